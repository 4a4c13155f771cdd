WITH v AS (
  SELECT 'shop_categories' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value FROM shop_categories
  UNION ALL SELECT 'shop_categories', 'name', name FROM shop_categories
  UNION ALL SELECT 'shop_order_statuses', 'id', CAST(id AS VARCHAR) FROM shop_order_statuses
  UNION ALL SELECT 'shop_order_statuses', 'name', name FROM shop_order_statuses
  UNION ALL SELECT 'shop_customers', 'id', CAST(id AS VARCHAR) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'email', email FROM shop_customers
  UNION ALL SELECT 'shop_products', 'id', CAST(id AS VARCHAR) FROM shop_products
  UNION ALL SELECT 'shop_orders', 'id', CAST(id AS VARCHAR) FROM shop_orders
  UNION ALL SELECT 'shop_order_items', 'id', CAST(id AS VARCHAR) FROM shop_order_items
)
SELECT table_name, column_name, value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM v WHERE value IS NOT NULL
GROUP BY table_name, column_name, value HAVING COUNT(*) > 1
