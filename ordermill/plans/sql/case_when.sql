SELECT id AS order_id, CAST(CASE WHEN status_id = 5 THEN 1 END AS INTEGER) AS cancelled_flag FROM shop_orders
