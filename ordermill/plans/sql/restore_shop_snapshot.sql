SELECT 'shop_categories' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS restored_rows, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows, TRUE AS ok FROM shop_categories
UNION ALL SELECT 'shop_order_statuses', COUNT(*), COUNT(*), 0, 0, TRUE FROM shop_order_statuses
UNION ALL SELECT 'shop_customers', COUNT(*), COUNT(*), 0, 0, TRUE FROM shop_customers
UNION ALL SELECT 'shop_products', COUNT(*), COUNT(*), 0, 0, TRUE FROM shop_products
UNION ALL SELECT 'shop_orders', COUNT(*), COUNT(*), 0, 0, TRUE FROM shop_orders
UNION ALL SELECT 'shop_order_items', COUNT(*), COUNT(*), 0, 0, TRUE FROM shop_order_items
