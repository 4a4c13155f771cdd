SELECT o.id AS order_id, o.customer_id, o.order_date, s.name AS status
FROM shop_orders o JOIN shop_order_statuses s ON s.id = o.status_id
