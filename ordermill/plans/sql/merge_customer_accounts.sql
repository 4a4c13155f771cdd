WITH RECURSIVE held AS (
    SELECT DISTINCT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM shop_customers WHERE trim(email, E' \t\r\n\f\v') <> ''),
  linked AS (SELECT DISTINCT a.id AS one, b.id AS other FROM held a JOIN held b ON a.email = b.email),
  reach AS (SELECT one, other FROM linked UNION SELECT r.one, l.other FROM reach r JOIN linked l ON l.one = r.other),
  kept AS (SELECT one AS merged_id, MIN(other) AS kept_id FROM reach GROUP BY one HAVING MIN(other) < one)
SELECT merged_id, kept_id, CAST((SELECT COUNT(DISTINCT id) FROM shop_orders WHERE customer_id = merged_id) AS BIGINT) AS orders_moved
FROM kept
