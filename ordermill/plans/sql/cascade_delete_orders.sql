WITH chosen AS (
    SELECT o.id FROM shop_orders o JOIN shop_order_statuses s ON s.id = o.status_id WHERE s.name = 'cancelled'
)
SELECT 'shop_orders' AS table_name, id AS row_id FROM shop_orders WHERE id IN (SELECT id FROM chosen)
UNION ALL
SELECT 'shop_order_items', id FROM shop_order_items WHERE order_id IN (SELECT id FROM chosen)
