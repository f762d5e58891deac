-- Share of buying customers beyond 180 days of recency.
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
q AS (
    SELECT DISTINCT fo.order_id, fo.customer_unique_id, CAST(fo.order_purchase_timestamp AS DATE) AS d
    FROM fo JOIN fi ON fo.order_id = fi.order_id
    WHERE fo.order_status = 'delivered' AND fo.order_purchase_timestamp IS NOT NULL
),
ref AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) AS r FROM fo WHERE order_status = 'delivered'),
p AS (SELECT customer_unique_id, max(d) AS l FROM q GROUP BY 1)
SELECT 180 AS threshold_days, count(*) AS customers, count(*) FILTER (WHERE ref.r - p.l > 180) AS at_risk_customers,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE ((20000 * count(*) FILTER (WHERE ref.r - p.l > 180) + count(*)) // (2 * count(*))) / 100.0 END AS churn_rate_pct
FROM p, ref
