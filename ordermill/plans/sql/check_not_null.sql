SELECT 'shop_categories' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count FROM shop_categories
UNION ALL
SELECT 'shop_categories' AS table_name, 'name' AS column_name, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count FROM shop_categories
UNION ALL
SELECT 'shop_order_statuses' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count FROM shop_order_statuses
UNION ALL
SELECT 'shop_order_statuses' AS table_name, 'name' AS column_name, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count FROM shop_order_statuses
UNION ALL
SELECT 'shop_customers' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'name' AS column_name, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'email' AS column_name, CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'city' AS column_name, CAST(COUNT(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'country' AS column_name, CAST(COUNT(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'created_at' AS column_name, CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'name' AS column_name, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'category_id' AS column_name, CAST(COUNT(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_count FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'price' AS column_name, CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'status_id' AS column_name, CAST(COUNT(*) FILTER (WHERE status_id IS NULL) AS BIGINT) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count FROM shop_order_items
