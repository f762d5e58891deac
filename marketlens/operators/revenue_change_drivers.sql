-- Month by month: revenue, and its change by customers, frequency, order size, category mix and price.
WITH di AS (
    SELECT DISTINCT i.*, c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS m,
           coalesce(t.product_category_name_english, 'Uncategorized') AS cat
    FROM raw_order_items i JOIN raw_orders o ON o.order_id = i.order_id JOIN raw_customers c ON c.customer_id = o.customer_id
    JOIN raw_products p ON p.product_id = i.product_id
    LEFT JOIN raw_category_translation t ON t.product_category_name = p.product_category_name
    WHERE i.seller_id IN (SELECT seller_id FROM raw_sellers) AND o.order_status = 'delivered'
      AND o.order_purchase_timestamp IS NOT NULL
),
t AS (
    SELECT m, count(DISTINCT person) AS n, count(DISTINCT order_id) / count(DISTINCT person) AS f,
           count(*) / count(DISTINCT order_id) AS u, CAST(sum(coalesce(price + freight_value, 0)) AS DOUBLE) / count(*) AS p
    FROM di GROUP BY m
),
c AS (
    SELECT di.m, cat, count(*) / (SELECT count(*) FROM di x WHERE x.m = di.m) AS s,
           CAST(sum(coalesce(price + freight_value, 0)) AS DOUBLE) / count(*) AS p
    FROM di GROUP BY di.m, cat
),
b AS (SELECT m, lag(m) OVER (ORDER BY m) AS m0 FROM t),
k AS (
    SELECT b.m, sum((coalesce(c1.s, 0) - coalesce(c0.s, 0)) * coalesce(c0.p, c1.p)) AS mix,
           sum(coalesce(c1.s, 0) * (coalesce(c1.p, 0) - coalesce(c0.p, c1.p))) AS price
    FROM b CROSS JOIN (SELECT DISTINCT cat FROM c) a
    LEFT JOIN c c1 ON c1.m = b.m AND c1.cat = a.cat LEFT JOIN c c0 ON c0.m = b.m0 AND c0.cat = a.cat
    WHERE b.m0 IS NOT NULL GROUP BY b.m
)
SELECT CAST(b.m AS DATE) AS month_start, t0.n * t0.f * t0.u * t0.p AS previous_revenue, t1.n * t1.f * t1.u * t1.p AS revenue,
       (t1.n - t0.n) * t0.f * t0.u * t0.p AS customers_effect, t1.n * (t1.f - t0.f) * t0.u * t0.p AS frequency_effect,
       t1.n * t1.f * (t1.u - t0.u) * t0.p AS size_effect, t1.n * t1.f * t1.u * k.mix AS mix_effect,
       t1.n * t1.f * t1.u * k.price AS price_effect
FROM b JOIN t t1 ON t1.m = b.m JOIN t t0 ON t0.m = b.m0 JOIN k ON k.m = b.m
