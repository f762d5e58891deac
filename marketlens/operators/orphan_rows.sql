-- Child rows without a parent for the six raw relationships.
WITH o AS (
    SELECT 'orders → customers' AS relationship,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_customers p WHERE p.customer_id = c.customer_id)) AS orphan_rows,
           count(*) AS child_rows FROM raw_orders c
    UNION ALL SELECT 'order_items → orders',
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)), count(*) FROM raw_order_items c
    UNION ALL SELECT 'order_items → products',
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = c.product_id)), count(*) FROM raw_order_items c
    UNION ALL SELECT 'order_items → sellers',
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_sellers p WHERE p.seller_id = c.seller_id)), count(*) FROM raw_order_items c
    UNION ALL SELECT 'payments → orders',
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)), count(*) FROM raw_payments c
    UNION ALL SELECT 'reviews → orders',
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)), count(*) FROM raw_reviews c
)
SELECT relationship, orphan_rows, child_rows, CASE WHEN orphan_rows = 0 THEN 'PASSED' ELSE 'FAILED' END AS status FROM o
