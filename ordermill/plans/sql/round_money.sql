WITH g AS (
  SELECT order_id, CAST(SUM(unit_price) * 100 AS HUGEINT) AS cents, COUNT(unit_price) AS n
  FROM shop_order_items GROUP BY order_id
)
SELECT order_id,
       CAST(CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 END
            AS DECIMAL(38,2)) AS avg_unit_price
FROM g
