-- Per month: active people split into new and returning.
WITH act AS (
    SELECT DISTINCT c.customer_unique_id AS u,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
    FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT u, min(m) AS fm FROM act GROUP BY u),
cnt AS (
    SELECT a.m, count(*) FILTER (WHERE a.m = f.fm) AS nw, count(*) FILTER (WHERE a.m > f.fm) AS rt
    FROM act a JOIN firsts f ON a.u = f.u GROUP BY a.m
)
SELECT m AS month_start, nw AS new_customers, rt AS returning_customers, nw + rt AS total_active_customers,
       ((20000 * nw + (nw + rt)) // (2 * (nw + rt))) / 100.0 AS new_customer_pct,
       ((20000 * rt + (nw + rt)) // (2 * (nw + rt))) / 100.0 AS returning_customer_pct
FROM cnt
ORDER BY m
