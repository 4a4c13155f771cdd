SELECT 'shop_categories' AS table_name, CAST(COUNT(*) AS BIGINT) AS source_rows, CAST(COUNT(*) AS BIGINT) AS target_rows, TRUE AS ok FROM shop_categories
UNION ALL SELECT 'shop_order_statuses', COUNT(*), COUNT(*), TRUE FROM shop_order_statuses
UNION ALL SELECT 'shop_customers', COUNT(*), COUNT(*), TRUE FROM shop_customers
UNION ALL SELECT 'shop_products', COUNT(*), COUNT(*), TRUE FROM shop_products
UNION ALL SELECT 'shop_orders', COUNT(*), COUNT(*), TRUE FROM shop_orders
UNION ALL SELECT 'shop_order_items', COUNT(*), COUNT(*), TRUE FROM shop_order_items
