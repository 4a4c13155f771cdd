SELECT id AS line_id, order_id, CAST(quantity * unit_price AS DECIMAL(22,2)) AS amount FROM shop_order_items
