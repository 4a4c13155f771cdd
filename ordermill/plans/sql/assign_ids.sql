SELECT seq, CAST((SELECT COALESCE(MAX(id), 0) FROM shop_customers) + ROW_NUMBER() OVER (ORDER BY seq) AS BIGINT) AS customer_id
FROM (SELECT DISTINCT seq FROM shop_customer_feed)
