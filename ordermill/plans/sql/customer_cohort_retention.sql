WITH member AS (SELECT id, strftime(MIN(created_at), '%Y-%m') AS cohort_month FROM shop_customers WHERE created_at IS NOT NULL GROUP BY id),
     size AS (SELECT cohort_month, COUNT(*) AS customers FROM member GROUP BY cohort_month),
     active AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS order_month FROM shop_orders WHERE order_date IS NOT NULL),
     counted AS (SELECT cohort_month, m.order_month, customers,
                        (SELECT COUNT(*) FROM active a JOIN member b ON b.id = a.customer_id
                         WHERE b.cohort_month = size.cohort_month AND a.order_month = m.order_month) AS found
                 FROM size JOIN (SELECT DISTINCT order_month FROM active) m ON m.order_month > cohort_month)
SELECT cohort_month, order_month, CAST(customers AS BIGINT) AS customers, CAST(found AS BIGINT) AS returning_customers,
       CAST(((20000 * found + customers) // (2 * customers)) / 100.0 AS DECIMAL(5,2)) AS retention_pct
FROM counted
