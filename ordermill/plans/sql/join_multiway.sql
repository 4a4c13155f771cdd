SELECT oi.id AS line_id, oi.product_id, p.name AS product_name, c.name AS category
FROM shop_order_items oi
JOIN shop_products p ON p.id = oi.product_id
JOIN shop_categories c ON c.id = p.category_id
