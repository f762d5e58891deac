-- Parent-child profile of the six raw relationships.
WITH rel AS (
    SELECT 'orders → customers' AS relationship, customer_id AS k, 'c' AS side FROM raw_orders
    UNION ALL SELECT 'orders → customers', customer_id, 'p' FROM raw_customers
    UNION ALL SELECT 'order_items → orders', order_id, 'c' FROM raw_order_items
    UNION ALL SELECT 'order_items → orders', order_id, 'p' FROM raw_orders
    UNION ALL SELECT 'order_items → products', product_id, 'c' FROM raw_order_items
    UNION ALL SELECT 'order_items → products', product_id, 'p' FROM raw_products
    UNION ALL SELECT 'order_items → sellers', seller_id, 'c' FROM raw_order_items
    UNION ALL SELECT 'order_items → sellers', seller_id, 'p' FROM raw_sellers
    UNION ALL SELECT 'payments → orders', order_id, 'c' FROM raw_payments
    UNION ALL SELECT 'payments → orders', order_id, 'p' FROM raw_orders
    UNION ALL SELECT 'reviews → orders', order_id, 'c' FROM raw_reviews
    UNION ALL SELECT 'reviews → orders', order_id, 'p' FROM raw_orders
),
kids AS (SELECT relationship, k, count(*) AS n FROM rel WHERE side = 'c' AND k IS NOT NULL GROUP BY 1, 2),
par AS (SELECT relationship, k FROM rel WHERE side = 'p'),
pc AS (
    SELECT p.relationship, coalesce(c.n, 0) AS n FROM par p LEFT JOIN kids c
      ON p.relationship = c.relationship AND p.k = c.k
),
names AS (SELECT DISTINCT relationship FROM rel)
SELECT nm.relationship,
       (SELECT count(*) FROM rel r WHERE r.relationship = nm.relationship AND r.side = 'c' AND r.k IS NULL) AS null_keys,
       (SELECT coalesce(sum(c.n), 0) FROM kids c WHERE c.relationship = nm.relationship
          AND NOT EXISTS (SELECT 1 FROM par p WHERE p.relationship = c.relationship AND p.k = c.k)) AS orphan_rows,
       (SELECT count(*) FROM pc WHERE pc.relationship = nm.relationship AND n = 0) AS parents_without_children,
       (SELECT count(*) FROM pc WHERE pc.relationship = nm.relationship AND n > 0) AS parents_with_children,
       (SELECT count(*) FROM pc WHERE pc.relationship = nm.relationship AND n = 1) AS parents_with_one,
       (SELECT count(*) FROM pc WHERE pc.relationship = nm.relationship AND n >= 2) AS parents_with_many,
       (SELECT coalesce(max(n), 0) FROM pc WHERE pc.relationship = nm.relationship) AS max_children
FROM names nm
