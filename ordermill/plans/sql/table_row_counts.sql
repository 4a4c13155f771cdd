SELECT table_name, row_count FROM (
  SELECT 1 AS pos, 'shop_categories' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM shop_categories
  UNION ALL SELECT 2, 'shop_order_statuses', COUNT(*) FROM shop_order_statuses
  UNION ALL SELECT 3, 'shop_customers', COUNT(*) FROM shop_customers
  UNION ALL SELECT 4, 'shop_products', COUNT(*) FROM shop_products
  UNION ALL SELECT 5, 'shop_orders', COUNT(*) FROM shop_orders
  UNION ALL SELECT 6, 'shop_order_items', COUNT(*) FROM shop_order_items
) ORDER BY pos
