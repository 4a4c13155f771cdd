SELECT seq, batch_no, name, email, city, created_at, 'Estonia' AS country FROM shop_customer_feed
