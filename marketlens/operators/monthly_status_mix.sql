-- Orders per purchase month and status, with the share of the month.
WITH fo AS (
    SELECT o.* FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL
),
cells AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m, order_status, count(*) AS n
    FROM fo GROUP BY 1, 2
),
totals AS (SELECT m, sum(n) AS t FROM cells GROUP BY m)
SELECT c.m AS month_start, c.order_status, c.n AS order_count,
       ((20000 * c.n + t.t) // (2 * t.t)) / 100.0 AS pct_of_month_total
FROM cells c JOIN totals t ON c.m = t.m
