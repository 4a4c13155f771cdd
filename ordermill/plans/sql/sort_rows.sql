SELECT id, name, category_id, price FROM shop_products ORDER BY price DESC NULLS LAST, id ASC
