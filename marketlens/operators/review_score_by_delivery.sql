-- Review scores (1-5 only) by how many calendar days delivered orders arrived
-- after their estimated date.
WITH fo AS (
    SELECT o.* FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
d AS (
    SELECT order_id,
           CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS delay
    FROM fo
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL
),
r AS (
    SELECT d.order_id, d.delay, rv.review_score
    FROM d JOIN raw_reviews rv ON rv.order_id = d.order_id
    WHERE rv.review_score BETWEEN 1 AND 5
)
SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on time'
            WHEN delay <= 7 THEN '1-7 days late' ELSE 'over 7 days late' END AS delay_bucket,
       count(DISTINCT order_id) AS orders,
       count(*) AS reviews,
       avg(review_score) AS avg_review_score,
       ((20000 * count(*) FILTER (WHERE review_score <= 2) + count(*)) // (2 * count(*))) / 100.0
           AS low_score_share_pct
FROM r
GROUP BY 1
