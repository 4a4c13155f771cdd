WITH s AS (
  SELECT product_id, COUNT(*) AS lines, SUM(quantity) AS units, SUM(quantity * unit_price) AS revenue
  FROM shop_order_items GROUP BY product_id
)
SELECT s.product_id, p.name, CAST(s.lines AS BIGINT) AS lines, CAST(s.units AS BIGINT) AS units,
       CAST(ROUND(s.revenue, 2) AS DECIMAL(38,2)) AS revenue
FROM s LEFT JOIN shop_products p ON p.id = s.product_id
