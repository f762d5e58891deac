-- Distinct scores and distinct people per shared review id.
WITH ids AS (SELECT review_id FROM raw_reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2),
rows_ AS (
    SELECT r.review_id, r.review_score, c.customer_unique_id
    FROM raw_reviews r
    LEFT JOIN raw_orders o ON r.order_id = o.order_id
    LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE r.review_id IN (SELECT review_id FROM ids)
),
per AS (
    SELECT review_id, count(DISTINCT review_score) AS s, count(DISTINCT customer_unique_id) AS p FROM rows_ GROUP BY review_id
)
SELECT 'review_score' AS attribute, s AS distinct_values, count(*) AS review_ids FROM per GROUP BY s
UNION ALL SELECT 'customer_unique_id', p, count(*) FROM per GROUP BY p
