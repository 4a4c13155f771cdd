WITH p AS (
  SELECT seq, name, email, city, trim(created_at) AS s,
         regexp_extract(trim(created_at), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$', ['d', 't', 'f', 'z']) AS m
  FROM shop_customer_feed
)
SELECT seq, name, email, city, 'Estonia' AS country,
       CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN try_strptime(m.d || ' ' || m.t || rpad(CASE WHEN m.f = '' THEN '.' ELSE m.f END, 7, '0')
                              || CASE WHEN m.z IN ('', 'Z') THEN '+00:00' ELSE m.z END,
                              '%Y-%m-%d %H:%M:%S.%f%z') END AS created_at
FROM p
