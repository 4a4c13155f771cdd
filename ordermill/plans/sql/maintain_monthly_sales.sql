SELECT strftime(o.order_date, '%Y-%m') AS month, p.category_id, c.name AS category, CAST(COUNT(DISTINCT o.id) AS BIGINT) AS orders_count,
       CAST(SUM(l.quantity) AS BIGINT) AS units_sold, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT ON (id) * FROM shop_order_items) l
JOIN (SELECT DISTINCT ON (id) * FROM shop_orders) o ON o.id = l.order_id
JOIN shop_products p ON p.id = l.product_id
JOIN shop_categories c ON c.id = p.category_id
GROUP BY 1, 2, 3
