SELECT status_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS buyers,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS orders
FROM shop_orders GROUP BY status_id
