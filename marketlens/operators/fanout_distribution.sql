-- Records per person and orders per review id.
WITH a AS (
    SELECT 'records_per_person' AS measure, count(DISTINCT customer_id) AS n FROM raw_customers
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
    UNION ALL
    SELECT 'orders_per_review', count(DISTINCT order_id) FROM raw_reviews
    WHERE review_id IS NOT NULL GROUP BY review_id
),
h AS (SELECT measure, n, count(*) AS keys FROM a GROUP BY measure, n),
t AS (SELECT measure, sum(keys) AS t FROM h GROUP BY measure)
SELECT h.measure, h.n, h.keys, ((20000 * h.keys + t.t) // (2 * t.t)) / 100.0 AS percent
FROM h JOIN t ON h.measure = t.measure
