SELECT id AS customer_id, name || ' #' || CAST(id AS VARCHAR) AS label FROM shop_customers
