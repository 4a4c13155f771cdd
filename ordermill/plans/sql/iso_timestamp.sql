SELECT id AS customer_id,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS created_text
FROM shop_customers
