SELECT 'shop_products' AS parent_table, oi.product_id AS parent_id, 'shop_order_items' AS child_table, oi.id AS child_id
FROM shop_order_items oi
WHERE oi.product_id IN (SELECT id FROM shop_products WHERE id % 7 = 0)
