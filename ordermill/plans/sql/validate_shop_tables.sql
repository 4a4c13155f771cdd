WITH d_categories AS (SELECT id, name, COUNT(*) AS copies FROM shop_categories GROUP BY ALL),
j_categories AS (SELECT x.*, (x.id IS NULL OR x.name IS NULL OR (x.id IS NOT NULL AND (SELECT COUNT(*) FROM d_categories y WHERE y.id = x.id) > 1) OR (x.name IS NOT NULL AND (SELECT COUNT(*) FROM d_categories y WHERE y.name = x.name) > 1)) AS bad FROM d_categories x),
k_categories AS (SELECT id FROM j_categories WHERE NOT bad),
d_order_statuses AS (SELECT id, name, COUNT(*) AS copies FROM shop_order_statuses GROUP BY ALL),
j_order_statuses AS (SELECT x.*, (x.id IS NULL OR x.name IS NULL OR (x.id IS NOT NULL AND (SELECT COUNT(*) FROM d_order_statuses y WHERE y.id = x.id) > 1) OR (x.name IS NOT NULL AND (SELECT COUNT(*) FROM d_order_statuses y WHERE y.name = x.name) > 1)) AS bad FROM d_order_statuses x),
k_order_statuses AS (SELECT id FROM j_order_statuses WHERE NOT bad),
d_customers AS (SELECT id, name, email, city, country, created_at, COUNT(*) AS copies FROM shop_customers GROUP BY ALL),
j_customers AS (SELECT x.*, (x.id IS NULL OR x.name IS NULL OR x.email IS NULL OR x.city IS NULL OR x.country IS NULL OR x.created_at IS NULL OR (x.id IS NOT NULL AND (SELECT COUNT(*) FROM d_customers y WHERE y.id = x.id) > 1) OR (x.email IS NOT NULL AND (SELECT COUNT(*) FROM d_customers y WHERE y.email = x.email) > 1)) AS bad FROM d_customers x),
k_customers AS (SELECT id FROM j_customers WHERE NOT bad),
d_products AS (SELECT id, name, category_id, price, COUNT(*) AS copies FROM shop_products GROUP BY ALL),
j_products AS (SELECT x.*, (x.id IS NULL OR x.name IS NULL OR x.category_id IS NULL OR x.price IS NULL OR (x.id IS NOT NULL AND (SELECT COUNT(*) FROM d_products y WHERE y.id = x.id) > 1) OR (x.category_id IS NOT NULL AND x.category_id NOT IN (SELECT id FROM k_categories))) AS bad FROM d_products x),
k_products AS (SELECT id FROM j_products WHERE NOT bad),
d_orders AS (SELECT id, customer_id, status_id, order_date, COUNT(*) AS copies FROM shop_orders GROUP BY ALL),
j_orders AS (SELECT x.*, (x.id IS NULL OR x.customer_id IS NULL OR x.status_id IS NULL OR x.order_date IS NULL OR (x.id IS NOT NULL AND (SELECT COUNT(*) FROM d_orders y WHERE y.id = x.id) > 1) OR (x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT id FROM k_customers)) OR (x.status_id IS NOT NULL AND x.status_id NOT IN (SELECT id FROM k_order_statuses))) AS bad FROM d_orders x),
k_orders AS (SELECT id FROM j_orders WHERE NOT bad),
d_order_items AS (SELECT id, order_id, product_id, quantity, unit_price, COUNT(*) AS copies FROM shop_order_items GROUP BY ALL),
j_order_items AS (SELECT x.*, (x.id IS NULL OR x.order_id IS NULL OR x.product_id IS NULL OR x.quantity IS NULL OR x.unit_price IS NULL OR (x.id IS NOT NULL AND (SELECT COUNT(*) FROM d_order_items y WHERE y.id = x.id) > 1) OR (x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT id FROM k_orders)) OR (x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT id FROM k_products))) AS bad FROM d_order_items x),
k_order_items AS (SELECT id FROM j_order_items WHERE NOT bad)
SELECT 'shop_categories' AS table_name, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS kept_rows, CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS quarantined_rows, CAST(SUM(copies - 1) AS BIGINT) AS repeats_dropped FROM j_categories
UNION ALL
SELECT 'shop_order_statuses' AS table_name, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS kept_rows, CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS quarantined_rows, CAST(SUM(copies - 1) AS BIGINT) AS repeats_dropped FROM j_order_statuses
UNION ALL
SELECT 'shop_customers' AS table_name, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS kept_rows, CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS quarantined_rows, CAST(SUM(copies - 1) AS BIGINT) AS repeats_dropped FROM j_customers
UNION ALL
SELECT 'shop_products' AS table_name, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS kept_rows, CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS quarantined_rows, CAST(SUM(copies - 1) AS BIGINT) AS repeats_dropped FROM j_products
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS kept_rows, CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS quarantined_rows, CAST(SUM(copies - 1) AS BIGINT) AS repeats_dropped FROM j_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS kept_rows, CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS quarantined_rows, CAST(SUM(copies - 1) AS BIGINT) AS repeats_dropped FROM j_order_items
