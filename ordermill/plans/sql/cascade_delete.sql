WITH d AS (SELECT DISTINCT id FROM shop_customers WHERE id % 7 = 0),
     ro AS (SELECT * FROM shop_orders WHERE customer_id IN (SELECT id FROM d))
SELECT 'shop_customers' AS table_name, id AS row_id FROM shop_customers WHERE id % 7 = 0
UNION ALL SELECT 'shop_orders', id FROM ro
UNION ALL SELECT 'shop_order_items', id FROM shop_order_items WHERE order_id IN (SELECT id FROM ro)
