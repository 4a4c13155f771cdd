SELECT 'order_statuses' AS lookup, id, name FROM shop_order_statuses
UNION ALL
SELECT 'categories', id, name FROM shop_categories
