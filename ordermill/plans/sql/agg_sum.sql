SELECT order_id, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS amount
FROM shop_order_items GROUP BY order_id
