SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS order_rows
FROM shop_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY order_rows DESC, customer_id ASC LIMIT 20
