-- Mean of each customer feature, as of the cutoff 180 days before the latest
-- delivered purchase date, among people who churned after it and among those
-- who bought again.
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
dated AS (
    SELECT order_id, customer_unique_id, CAST(order_purchase_timestamp AS DATE) AS d
    FROM fo
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
),
cut AS (SELECT max(d) - 180 AS c FROM dated),
before AS (SELECT dated.* FROM dated, cut WHERE d <= cut.c),
came_back AS (SELECT DISTINCT customer_unique_id FROM dated, cut WHERE d > cut.c),
people AS (
    SELECT customer_unique_id, count(*) AS n, max(d) AS last_d, min(d) AS first_d
    FROM before GROUP BY 1
),
item_stats AS (
    SELECT b.customer_unique_id, CAST(sum(fi.price + fi.freight_value) AS DOUBLE) AS rev, count(*) AS units
    FROM fi JOIN before b ON fi.order_id = b.order_id GROUP BY 1
),
pay_stats AS (
    SELECT b.customer_unique_id, count(*) AS payments,
           avg(p.payment_installments) AS inst,
           avg(CAST(p.payment_type = 'voucher' AS DOUBLE)) AS voucher
    FROM raw_payments p JOIN before b ON p.order_id = b.order_id GROUP BY 1
),
review_stats AS (
    SELECT b.customer_unique_id, avg(r.review_score) AS score, count(*) AS reviews
    FROM raw_reviews r JOIN before b ON r.order_id = b.order_id, cut
    WHERE CAST(r.review_creation_date AS DATE) <= cut.c
    GROUP BY 1
),
feat AS (
    SELECT CASE WHEN cb.customer_unique_id IS NULL THEN 1 ELSE 0 END AS label,
           CAST(p.n AS DOUBLE) AS orders_before,
           CAST(cut.c - p.last_d AS DOUBLE) AS days_since_last,
           CAST(cut.c - p.first_d AS DOUBLE) AS tenure_days,
           coalesce(i.rev, 0.0) AS revenue_before,
           CAST(coalesce(i.units, 0) AS DOUBLE) AS units_before,
           CAST(rs.score AS DOUBLE) AS avg_review_score,
           CAST(coalesce(rs.reviews, 0) AS DOUBLE) AS reviews_before,
           CAST(coalesce(ps.payments, 0) AS DOUBLE) AS payments_before,
           CAST(ps.inst AS DOUBLE) AS avg_installments,
           CAST(ps.voucher AS DOUBLE) AS voucher_share
    FROM people p
    CROSS JOIN cut
    LEFT JOIN came_back cb ON cb.customer_unique_id = p.customer_unique_id
    LEFT JOIN item_stats i ON i.customer_unique_id = p.customer_unique_id
    LEFT JOIN pay_stats ps ON ps.customer_unique_id = p.customer_unique_id
    LEFT JOIN review_stats rs ON rs.customer_unique_id = p.customer_unique_id
),
features(feature) AS (
    VALUES ('orders_before'), ('days_since_last'), ('tenure_days'), ('revenue_before'), ('units_before'),
           ('avg_review_score'), ('reviews_before'), ('payments_before'), ('avg_installments'), ('voucher_share')
),
long AS (
    SELECT f.feature, feat.label,
           CASE f.feature
               WHEN 'orders_before' THEN orders_before WHEN 'days_since_last' THEN days_since_last
               WHEN 'tenure_days' THEN tenure_days WHEN 'revenue_before' THEN revenue_before
               WHEN 'units_before' THEN units_before WHEN 'avg_review_score' THEN avg_review_score
               WHEN 'reviews_before' THEN reviews_before WHEN 'payments_before' THEN payments_before
               WHEN 'avg_installments' THEN avg_installments WHEN 'voucher_share' THEN voucher_share
           END AS v
    FROM feat CROSS JOIN features f
)
SELECT f.feature,
       count(CASE WHEN label = 1 THEN v END) AS churned_customers,
       avg(CASE WHEN label = 1 THEN v END) AS churned_mean,
       count(CASE WHEN label = 0 THEN v END) AS returning_customers,
       avg(CASE WHEN label = 0 THEN v END) AS returning_mean,
       avg(CASE WHEN label = 1 THEN v END) - avg(CASE WHEN label = 0 THEN v END) AS difference
FROM features f LEFT JOIN long USING (feature)
GROUP BY f.feature
