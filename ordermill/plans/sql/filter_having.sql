SELECT customer_id, CAST(COUNT(DISTINCT id) AS BIGINT) AS order_count
FROM shop_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT id) >= 10
