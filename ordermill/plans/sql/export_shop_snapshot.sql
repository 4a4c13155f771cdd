SELECT 'shop_categories' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, 'id bigint, name string' AS schema FROM shop_categories
UNION ALL SELECT 'shop_order_statuses', COUNT(*), 'id bigint, name string' FROM shop_order_statuses
UNION ALL SELECT 'shop_customers', COUNT(*), 'id bigint, name string, email string, city string, country string, created_at timestamp' FROM shop_customers
UNION ALL SELECT 'shop_products', COUNT(*), 'id bigint, name string, category_id bigint, price decimal(12,2)' FROM shop_products
UNION ALL SELECT 'shop_orders', COUNT(*), 'id bigint, customer_id bigint, status_id bigint, order_date date' FROM shop_orders
UNION ALL SELECT 'shop_order_items', COUNT(*), 'id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2)' FROM shop_order_items
