WITH line AS (SELECT DISTINCT ON (id) * FROM shop_order_items),
     total AS (SELECT order_id, SUM(quantity * unit_price) AS amount FROM line GROUP BY order_id),
     placed AS (SELECT DISTINCT ON (o.id) o.* FROM shop_orders o JOIN shop_order_statuses s ON s.id = o.status_id AND s.name <> 'cancelled'),
     buyer AS (SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(*) AS orders_count, SUM(amount) AS total_spent
               FROM placed JOIN total ON order_id = placed.id
               WHERE customer_id IN (SELECT id FROM shop_customers) GROUP BY customer_id)
SELECT customer_id, last_order_date, CAST(orders_count AS BIGINT) AS orders_count, CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total_spent NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM buyer
