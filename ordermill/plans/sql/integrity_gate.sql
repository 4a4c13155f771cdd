SELECT 'unique' AS rule, 'shop_categories' AS table_name, 'id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT id FROM shop_categories WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'unique' AS rule, 'shop_order_statuses' AS table_name, 'id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT id FROM shop_order_statuses WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'unique' AS rule, 'shop_customers' AS table_name, 'id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT id FROM shop_customers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'unique' AS rule, 'shop_products' AS table_name, 'id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT id FROM shop_products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'unique' AS rule, 'shop_orders' AS table_name, 'id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'unique' AS rule, 'shop_order_items' AS table_name, 'id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT id FROM shop_order_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'unique' AS rule, 'shop_categories' AS table_name, 'name' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT name FROM shop_categories WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'unique' AS rule, 'shop_order_statuses' AS table_name, 'name' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT name FROM shop_order_statuses WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'unique' AS rule, 'shop_customers' AS table_name, 'email' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT email FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'not_null', 'shop_categories', 'id', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM shop_categories
UNION ALL
SELECT 'not_null', 'shop_categories', 'name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM shop_categories
UNION ALL
SELECT 'not_null', 'shop_order_statuses', 'id', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM shop_order_statuses
UNION ALL
SELECT 'not_null', 'shop_order_statuses', 'name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM shop_order_statuses
UNION ALL
SELECT 'not_null', 'shop_customers', 'id', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM shop_customers
UNION ALL
SELECT 'not_null', 'shop_customers', 'name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM shop_customers
UNION ALL
SELECT 'not_null', 'shop_customers', 'email', CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) FROM shop_customers
UNION ALL
SELECT 'not_null', 'shop_customers', 'city', CAST(COUNT(*) FILTER (WHERE city IS NULL) AS BIGINT) FROM shop_customers
UNION ALL
SELECT 'not_null', 'shop_customers', 'country', CAST(COUNT(*) FILTER (WHERE country IS NULL) AS BIGINT) FROM shop_customers
UNION ALL
SELECT 'not_null', 'shop_customers', 'created_at', CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) FROM shop_customers
UNION ALL
SELECT 'not_null', 'shop_products', 'id', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM shop_products
UNION ALL
SELECT 'not_null', 'shop_products', 'name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM shop_products
UNION ALL
SELECT 'not_null', 'shop_products', 'category_id', CAST(COUNT(*) FILTER (WHERE category_id IS NULL) AS BIGINT) FROM shop_products
UNION ALL
SELECT 'not_null', 'shop_products', 'price', CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) FROM shop_products
UNION ALL
SELECT 'not_null', 'shop_orders', 'id', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'not_null', 'shop_orders', 'customer_id', CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'not_null', 'shop_orders', 'status_id', CAST(COUNT(*) FILTER (WHERE status_id IS NULL) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'not_null', 'shop_orders', 'order_date', CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'not_null', 'shop_order_items', 'id', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM shop_order_items
UNION ALL
SELECT 'not_null', 'shop_order_items', 'order_id', CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM shop_order_items
UNION ALL
SELECT 'not_null', 'shop_order_items', 'product_id', CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM shop_order_items
UNION ALL
SELECT 'not_null', 'shop_order_items', 'quantity', CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) FROM shop_order_items
UNION ALL
SELECT 'not_null', 'shop_order_items', 'unit_price', CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) FROM shop_order_items
UNION ALL
SELECT 'foreign_key', 'shop_products', 'category_id', CAST(COUNT(*) AS BIGINT) FROM shop_products x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_categories y WHERE y.id = x.category_id)
UNION ALL
SELECT 'foreign_key', 'shop_orders', 'customer_id', CAST(COUNT(*) AS BIGINT) FROM shop_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers y WHERE y.id = x.customer_id)
UNION ALL
SELECT 'foreign_key', 'shop_orders', 'status_id', CAST(COUNT(*) AS BIGINT) FROM shop_orders x WHERE x.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_order_statuses y WHERE y.id = x.status_id)
UNION ALL
SELECT 'foreign_key', 'shop_order_items', 'order_id', CAST(COUNT(*) AS BIGINT) FROM shop_order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.id = x.order_id)
UNION ALL
SELECT 'foreign_key', 'shop_order_items', 'product_id', CAST(COUNT(*) AS BIGINT) FROM shop_order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products y WHERE y.id = x.product_id)
