SELECT oi.product_id, p.name, CAST(SUM(oi.quantity) AS BIGINT) AS total_qty
FROM shop_order_items oi JOIN shop_products p ON p.id = oi.product_id
GROUP BY oi.product_id, p.name
