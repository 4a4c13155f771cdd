SELECT tbl, n FROM (
  SELECT 1 AS pos, 'customers' AS tbl, CAST(COUNT(*) AS BIGINT) AS n FROM shop_customers
  UNION ALL SELECT 2, 'products', COUNT(*) FROM shop_products
  UNION ALL SELECT 3, 'orders', COUNT(*) FROM shop_orders
  UNION ALL SELECT 4, 'order_items', COUNT(*) FROM shop_order_items
) ORDER BY pos
