SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS order_rows,
       CAST(COUNT(*) FILTER (WHERE status_id = 5) AS BIGINT) AS cancelled_rows
FROM shop_orders GROUP BY customer_id
