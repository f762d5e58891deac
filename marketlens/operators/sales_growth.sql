-- Month-over-month and year-over-year growth of delivered revenue and orders.
WITH fo AS (
    SELECT o.* FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
fi AS (
    SELECT DISTINCT i.*
    FROM raw_order_items i
    WHERE i.order_id IN (SELECT order_id FROM fo)
      AND i.product_id IN (SELECT product_id FROM raw_products)
      AND i.seller_id IN (SELECT seller_id FROM raw_sellers)
),
rev AS (SELECT order_id, sum(price + freight_value) AS r FROM fi GROUP BY order_id),
monthly AS (
    SELECT CAST(date_trunc('month', fo.order_purchase_timestamp) AS DATE) AS m,
           coalesce(sum(rev.r) FILTER (WHERE fo.order_status = 'delivered'), 0) AS rev,
           count(*) FILTER (WHERE fo.order_status = 'delivered') AS n
    FROM fo LEFT JOIN rev ON fo.order_id = rev.order_id
    WHERE fo.order_purchase_timestamp IS NOT NULL
    GROUP BY 1
),
prev AS (
    SELECT a.m, a.rev, a.n,
           (SELECT b.rev FROM monthly b WHERE b.m < a.m ORDER BY b.m DESC LIMIT 1) AS pm_rev,
           (SELECT b.n FROM monthly b WHERE b.m < a.m ORDER BY b.m DESC LIMIT 1) AS pm_n,
           (SELECT b.rev FROM monthly b WHERE b.m < a.m AND month(b.m) = month(a.m)
             ORDER BY b.m DESC LIMIT 1) AS py_rev,
           (SELECT b.n FROM monthly b WHERE b.m < a.m AND month(b.m) = month(a.m)
             ORDER BY b.m DESC LIMIT 1) AS py_n
    FROM monthly a
)
SELECT m AS month_start,
       CAST(rev AS DOUBLE) AS net_revenue,
       n AS net_orders,
       CAST(pm_rev AS DOUBLE) AS previous_month_revenue,
       CASE WHEN pm_rev = 0 THEN NULL ELSE (CAST(rev AS DOUBLE) - CAST(pm_rev AS DOUBLE)) / CAST(pm_rev AS DOUBLE) * 100 END AS mom_revenue_growth_pct,
       pm_n AS previous_month_orders,
       CASE WHEN pm_n = 0 THEN NULL ELSE (CAST(n AS DOUBLE) - pm_n) / pm_n * 100 END AS mom_orders_growth_pct,
       CAST(py_rev AS DOUBLE) AS previous_year_revenue,
       CASE WHEN py_rev = 0 THEN NULL ELSE (CAST(rev AS DOUBLE) - CAST(py_rev AS DOUBLE)) / CAST(py_rev AS DOUBLE) * 100 END AS yoy_revenue_growth_pct,
       py_n AS previous_year_orders,
       CASE WHEN py_n = 0 THEN NULL ELSE (CAST(n AS DOUBLE) - py_n) / py_n * 100 END AS yoy_orders_growth_pct
FROM prev
ORDER BY m
