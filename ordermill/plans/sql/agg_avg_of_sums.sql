WITH ot AS (
  SELECT order_id, SUM(quantity * unit_price) AS order_total FROM shop_order_items GROUP BY order_id
), g AS (
  SELECT o.status_id, COUNT(DISTINCT o.id) AS orders,
         CAST(SUM(ot.order_total) * 100 AS HUGEINT) AS cents, COUNT(ot.order_total) AS n
  FROM shop_orders o JOIN ot ON ot.order_id = o.id
  GROUP BY o.status_id
)
SELECT status_id, CAST(orders AS BIGINT) AS orders,
       CAST(CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 END
            AS DECIMAL(38,2)) AS avg_order_value
FROM g
