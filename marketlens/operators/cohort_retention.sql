-- Cohort retention by first delivered month and activity month.
WITH act AS (
    SELECT DISTINCT c.customer_unique_id AS u,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
    FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT u, min(m) AS fm FROM act GROUP BY u),
sizes AS (SELECT fm, count(*) AS s FROM firsts GROUP BY fm),
cells AS (
    SELECT f.fm, a.m, count(*) AS n FROM act a JOIN firsts f ON a.u = f.u GROUP BY 1, 2
)
SELECT c.fm AS cohort_month, c.m AS activity_month,
       CAST((year(c.m) - year(c.fm)) * 12 + month(c.m) - month(c.fm) AS INTEGER) AS months_since_first_purchase,
       s.s AS cohort_customers, c.n AS retained_customers,
       ((20000 * c.n + s.s) // (2 * s.s)) / 100.0 AS retention_rate_pct
FROM cells c JOIN sizes s ON c.fm = s.fm
