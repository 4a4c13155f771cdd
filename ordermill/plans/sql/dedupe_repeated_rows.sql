SELECT id, order_id, product_id, quantity, unit_price, CAST(COUNT(*) AS BIGINT) AS copies
FROM shop_order_items GROUP BY ALL
