SELECT customer_id, status_id, CAST(COUNT(*) AS BIGINT) AS order_rows
FROM shop_orders GROUP BY customer_id, status_id
