SELECT id AS customer_id, lower(email) AS email_lower FROM shop_customers
