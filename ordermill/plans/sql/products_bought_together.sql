WITH basket AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IN (SELECT id FROM shop_products)),
     single AS (SELECT product_id, COUNT(*) AS orders FROM basket GROUP BY product_id),
     pair AS (SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders_together
              FROM basket x JOIN basket y ON x.order_id = y.order_id AND x.product_id < y.product_id
              GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT product_a, product_b, orders_together, CAST(a.orders AS BIGINT) AS orders_a, CAST(b.orders AS BIGINT) AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM basket) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pair JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
