WITH ot AS (
  SELECT order_id, CAST(COUNT(*) AS BIGINT) AS line_count,
         CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS order_total
  FROM shop_order_items GROUP BY order_id
)
SELECT o.id AS order_id, o.customer_id, ot.line_count, ot.order_total
FROM shop_orders o JOIN ot ON ot.order_id = o.id
