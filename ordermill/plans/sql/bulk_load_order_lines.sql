SELECT CAST(COUNT(*) AS BIGINT) AS loaded_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM shop_order_items
