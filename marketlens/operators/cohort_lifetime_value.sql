-- Average delivered revenue per person of each first-purchase-month cohort
-- within 3, 6 and 12 months (month 0 being the cohort month).
WITH fo AS (
    SELECT o.*, c.customer_unique_id
    FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
fi AS (
    SELECT DISTINCT i.*
    FROM raw_order_items i
    WHERE i.order_id IN (SELECT order_id FROM fo)
      AND i.product_id IN (SELECT product_id FROM raw_products)
      AND i.seller_id IN (SELECT seller_id FROM raw_sellers)
),
rev AS (SELECT order_id, sum(price + freight_value) AS r FROM fi GROUP BY 1),
po AS (
    SELECT fo.customer_unique_id, CAST(date_trunc('month', fo.order_purchase_timestamp) AS DATE) AS m, rev.r
    FROM fo LEFT JOIN rev ON rev.order_id = fo.order_id
    WHERE fo.order_status = 'delivered' AND fo.order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT customer_unique_id, min(m) AS cohort_month FROM po GROUP BY 1),
latest AS (SELECT max(m) AS l FROM po),
placed AS (
    SELECT f.cohort_month, po.r,
           (year(po.m) - year(f.cohort_month)) * 12 + (month(po.m) - month(f.cohort_month)) AS k
    FROM po JOIN firsts f ON f.customer_unique_id = po.customer_unique_id
),
sizes AS (SELECT cohort_month, count(*) AS n FROM firsts GROUP BY 1),
sums AS (
    SELECT cohort_month,
           sum(CASE WHEN k < 3 THEN r END) AS r3,
           sum(CASE WHEN k < 6 THEN r END) AS r6,
           sum(CASE WHEN k < 12 THEN r END) AS r12
    FROM placed GROUP BY 1
)
SELECT s.cohort_month, s.n AS cohort_customers,
       CAST((year(l) - year(s.cohort_month)) * 12 + (month(l) - month(s.cohort_month)) + 1 AS INTEGER)
           AS months_observed,
       coalesce(CAST(u.r3 AS DOUBLE) / s.n, 0.0) AS value_3m,
       coalesce(CAST(u.r6 AS DOUBLE) / s.n, 0.0) AS value_6m,
       coalesce(CAST(u.r12 AS DOUBLE) / s.n, 0.0) AS value_12m
FROM sizes s LEFT JOIN sums u ON u.cohort_month = s.cohort_month, latest
