SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS order_rows,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_orders
FROM shop_orders GROUP BY 1
