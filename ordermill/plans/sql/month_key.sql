SELECT id AS order_id, strftime(order_date, '%Y-%m') AS month FROM shop_orders
