SELECT order_id, CAST(COUNT(*) AS BIGINT) AS line_rows FROM shop_order_items GROUP BY order_id
UNION ALL
SELECT NULL, CAST(COUNT(*) AS BIGINT) FROM shop_order_items
