SELECT DISTINCT id, customer_id, status_id, order_date FROM shop_orders
