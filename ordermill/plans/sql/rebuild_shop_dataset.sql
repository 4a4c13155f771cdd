SELECT 'shop_categories' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM shop_categories
UNION ALL SELECT 'shop_order_statuses', COUNT(*) FROM shop_order_statuses
UNION ALL SELECT 'shop_customers', COUNT(*) FROM shop_customers
UNION ALL SELECT 'shop_products', COUNT(*) FROM shop_products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', COUNT(*) FROM shop_order_items
