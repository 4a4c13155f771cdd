SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS ids, CAST(COUNT(*) AS BIGINT) AS rows
FROM shop_customers WHERE email IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT id) >= 2
