SELECT id AS customer_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date FROM shop_customers
