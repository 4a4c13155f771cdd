WITH numbered AS (SELECT *, row_number() OVER () AS rn FROM shop_customers),
     latest AS (
       SELECT id, arg_max({'name': name, 'email': email, 'city': city, 'country': country,
                           'created_at': created_at}, rn) AS r
       FROM numbered GROUP BY id)
SELECT id, r.name AS name, r.email AS email, r.city AS city, r.country AS country, r.created_at AS created_at
FROM latest
