-- Each person's figures 180 days before the latest delivered purchase, and whether they bought later.
WITH fo AS (
    SELECT o.*, c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS day
    FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
),
cut AS (SELECT max(day) - 180 AS c FROM fo),
k AS (SELECT * FROM fo, cut WHERE day <= c),
i AS (
    SELECT order_id, count(*) AS units, sum(price + freight_value) AS revenue
    FROM (SELECT DISTINCT * FROM raw_order_items WHERE product_id IN (SELECT product_id FROM raw_products)
          AND seller_id IN (SELECT seller_id FROM raw_sellers)) GROUP BY order_id
),
r AS (
    SELECT k.person, avg(review_score) AS score FROM raw_reviews v JOIN k ON k.order_id = v.order_id
    WHERE review_score BETWEEN 1 AND 5 AND CAST(review_answer_timestamp AS DATE) <= c GROUP BY k.person
),
p AS (
    SELECT k.person, sum(payment_value) AS paid, max(payment_installments) AS installments
    FROM raw_payments v JOIN k ON k.order_id = v.order_id GROUP BY k.person
),
o AS (
    SELECT person, count(*) AS orders, coalesce(sum(units), 0) AS units, coalesce(sum(revenue), 0) AS revenue,
           max(c) - max(day) AS recency, max(day) - min(day) AS lifetime,
           count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) <= c
               AND CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS late
    FROM k LEFT JOIN i ON i.order_id = k.order_id GROUP BY person
)
SELECT o.person AS customer_unique_id, orders, units, CAST(revenue AS DOUBLE) AS revenue, recency AS recency_days,
       lifetime AS lifetime_days, CAST(coalesce(paid, 0) AS DOUBLE) AS payment_value, installments AS max_installments,
       late AS late_deliveries, score AS avg_review_score,
       CASE WHEN o.person IN (SELECT person FROM fo, cut WHERE day > c) THEN 0 ELSE 1 END AS label
FROM o LEFT JOIN p ON p.person = o.person LEFT JOIN r ON r.person = o.person
