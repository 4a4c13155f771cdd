SELECT id AS customer_id, name AS customer_name, email, city FROM shop_customers
