SELECT 'shop_categories' AS table_name, 'id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_count, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value FROM shop_categories
UNION ALL
SELECT 'shop_categories' AS table_name, 'name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT name) AS BIGINT) AS distinct_count, CAST(MIN(name) AS VARCHAR) AS min_value, CAST(MAX(name) AS VARCHAR) AS max_value FROM shop_categories
UNION ALL
SELECT 'shop_order_statuses' AS table_name, 'id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_count, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value FROM shop_order_statuses
UNION ALL
SELECT 'shop_order_statuses' AS table_name, 'name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT name) AS BIGINT) AS distinct_count, CAST(MIN(name) AS VARCHAR) AS min_value, CAST(MAX(name) AS VARCHAR) AS max_value FROM shop_order_statuses
UNION ALL
SELECT 'shop_customers' AS table_name, 'id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_count, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT name) AS BIGINT) AS distinct_count, CAST(MIN(name) AS VARCHAR) AS min_value, CAST(MAX(name) AS VARCHAR) AS max_value FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'email' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT email) AS BIGINT) AS distinct_count, CAST(MIN(email) AS VARCHAR) AS min_value, CAST(MAX(email) AS VARCHAR) AS max_value FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'city' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT city) AS BIGINT) AS distinct_count, CAST(MIN(city) AS VARCHAR) AS min_value, CAST(MAX(city) AS VARCHAR) AS max_value FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'country' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT country) AS BIGINT) AS distinct_count, CAST(MIN(country) AS VARCHAR) AS min_value, CAST(MAX(country) AS VARCHAR) AS max_value FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'created_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT created_at) AS BIGINT) AS distinct_count, strftime(MIN(created_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(MAX(created_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 'id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_count, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT name) AS BIGINT) AS distinct_count, CAST(MIN(name) AS VARCHAR) AS min_value, CAST(MAX(name) AS VARCHAR) AS max_value FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'category_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT category_id) AS BIGINT) AS distinct_count, CAST(MIN(category_id) AS VARCHAR) AS min_value, CAST(MAX(category_id) AS VARCHAR) AS max_value FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'price' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT price) AS BIGINT) AS distinct_count, CAST(MIN(price) AS VARCHAR) AS min_value, CAST(MAX(price) AS VARCHAR) AS max_value FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, 'id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_count, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_count, CAST(MIN(customer_id) AS VARCHAR) AS min_value, CAST(MAX(customer_id) AS VARCHAR) AS max_value FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'status_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE status_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT status_id) AS BIGINT) AS distinct_count, CAST(MIN(status_id) AS VARCHAR) AS min_value, CAST(MAX(status_id) AS VARCHAR) AS max_value FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS distinct_count, strftime(MIN(order_date), '%Y-%m-%d') AS min_value, strftime(MAX(order_date), '%Y-%m-%d') AS max_value FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, 'id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_count, CAST(MIN(id) AS VARCHAR) AS min_value, CAST(MAX(id) AS VARCHAR) AS max_value FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_count, CAST(MIN(order_id) AS VARCHAR) AS min_value, CAST(MAX(order_id) AS VARCHAR) AS max_value FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_count, CAST(MIN(product_id) AS VARCHAR) AS min_value, CAST(MAX(product_id) AS VARCHAR) AS max_value FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT quantity) AS BIGINT) AS distinct_count, CAST(MIN(quantity) AS VARCHAR) AS min_value, CAST(MAX(quantity) AS VARCHAR) AS max_value FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT unit_price) AS BIGINT) AS distinct_count, CAST(MIN(unit_price) AS VARCHAR) AS min_value, CAST(MAX(unit_price) AS VARCHAR) AS max_value FROM shop_order_items
