SELECT 'shop_products' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM shop_products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', COUNT(*) FROM shop_order_items
