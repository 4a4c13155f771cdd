SELECT oi.id AS line_id, oi.order_id, o.customer_id, o.order_date
FROM shop_order_items oi JOIN shop_orders o ON o.id = oi.order_id
