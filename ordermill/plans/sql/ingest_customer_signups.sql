WITH feed AS (
  SELECT DISTINCT ON (seq) seq, name, email, city, created_at FROM shop_customer_feed ORDER BY seq
), p AS (
  SELECT seq, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, regexp_replace(email, '^\s+|\s+$', '', 'g') AS email, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, trim(created_at) AS s,
         regexp_extract(trim(created_at), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$',
                        ['d', 't', 'f', 'z']) AS m
  FROM feed
), c AS (
  SELECT seq, name, email, city,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_strptime(m.d || ' ' || m.t || rpad(CASE WHEN m.f = '' THEN '.' ELSE m.f END, 7, '0')
                                || CASE WHEN m.z IN ('', 'Z') THEN '+00:00' ELSE m.z END,
                                '%Y-%m-%d %H:%M:%S.%f%z') END AS created_at
  FROM p
), valid AS (
  SELECT * FROM c
  WHERE coalesce(name, '') <> '' AND coalesce(email, '') <> '' AND coalesce(city, '') <> ''
    AND created_at IS NOT NULL
    AND email NOT IN (SELECT email FROM shop_customers WHERE email IS NOT NULL)
), firsts AS (
  SELECT * FROM valid WHERE seq = (SELECT min(v2.seq) FROM valid v2 WHERE v2.email = valid.email)
)
SELECT CAST((SELECT coalesce(max(id), 0) FROM shop_customers) + row_number() OVER (ORDER BY seq) AS BIGINT) AS id,
       name, email, city, 'Estonia' AS country, created_at
FROM firsts
