WITH g AS (SELECT status_id, COUNT(*) AS order_rows FROM shop_orders GROUP BY status_id),
     t AS (SELECT COUNT(*) AS total FROM shop_orders)
SELECT status_id, CAST(order_rows AS BIGINT) AS order_rows,
       CAST(CAST((20000 * order_rows + total) // (2 * total) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) AS share_pct
FROM g, t
