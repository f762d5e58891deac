-- Per person: delivered purchase dates, orders, units, revenue, lifetime, recency and risk.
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
per_order AS (
    SELECT fo.order_id, fo.customer_unique_id, CAST(fo.order_purchase_timestamp AS DATE) AS d,
           count(*) AS units, sum(fi.price + fi.freight_value) AS rev
    FROM fo JOIN fi ON fo.order_id = fi.order_id
    WHERE fo.order_status = 'delivered' AND fo.order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
),
ref AS (
    SELECT max(CAST(order_purchase_timestamp AS DATE)) AS r FROM fo
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
),
p AS (
    SELECT customer_unique_id, min(d) AS f, max(d) AS l, count(*) AS n, sum(units) AS u, sum(rev) AS rev
    FROM per_order GROUP BY 1
)
SELECT customer_unique_id, f AS first_purchase_date, l AS last_purchase_date,
       n AS total_orders, CAST(u AS BIGINT) AS total_units, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(rev AS DOUBLE) / n AS avg_order_value,
       CAST(l - f AS INTEGER) AS customer_lifetime_days,
       CAST(ref.r - l AS INTEGER) AS recency_days,
       (ref.r - l) > 180 AS is_at_risk
FROM p, ref
