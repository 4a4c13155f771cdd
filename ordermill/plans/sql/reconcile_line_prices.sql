SELECT p.id AS product_id, p.name AS product_name, p.price AS current_price, CAST(COUNT(*) AS BIGINT) AS compared_lines,
       CAST(COUNT(*) FILTER (unit_price > price) AS BIGINT) AS lines_above, CAST(COUNT(*) FILTER (unit_price < price) AS BIGINT) AS lines_below,
       MIN(unit_price) FILTER (unit_price <> price) AS lowest_paid, MAX(unit_price) FILTER (unit_price <> price) AS highest_paid,
       CAST(SUM(quantity * (unit_price - price)) FILTER (unit_price <> price) AS DECIMAL(38,2)) AS amount_difference
FROM (SELECT DISTINCT ON (id) * FROM shop_order_items) l JOIN shop_products p ON p.id = l.product_id
WHERE unit_price IS NOT NULL
GROUP BY p.id, p.name, p.price HAVING COUNT(*) FILTER (unit_price <> price) > 0
