SELECT 'shop_products' AS child_table, x.id AS row_id, 'category_id' AS fk_column, 'shop_categories' AS parent_table FROM shop_products x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_categories y WHERE y.id = x.category_id)
UNION ALL
SELECT 'shop_orders' AS child_table, x.id AS row_id, 'customer_id' AS fk_column, 'shop_customers' AS parent_table FROM shop_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers y WHERE y.id = x.customer_id)
UNION ALL
SELECT 'shop_orders' AS child_table, x.id AS row_id, 'status_id' AS fk_column, 'shop_order_statuses' AS parent_table FROM shop_orders x WHERE x.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_order_statuses y WHERE y.id = x.status_id)
UNION ALL
SELECT 'shop_order_items' AS child_table, x.id AS row_id, 'order_id' AS fk_column, 'shop_orders' AS parent_table FROM shop_order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.id = x.order_id)
UNION ALL
SELECT 'shop_order_items' AS child_table, x.id AS row_id, 'product_id' AS fk_column, 'shop_products' AS parent_table FROM shop_order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products y WHERE y.id = x.product_id)
