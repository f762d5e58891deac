-- Monthly gross/net item revenue, order counts and average order value.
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
rev AS (SELECT order_id, sum(price + freight_value) AS r FROM fi GROUP BY order_id),
o AS (
    SELECT fo.order_status, CAST(date_trunc('month', fo.order_purchase_timestamp) AS DATE) AS m, rev.r
    FROM fo LEFT JOIN rev ON fo.order_id = rev.order_id
)
SELECT CAST(year(m) AS INTEGER) AS year,
       CAST(month(m) AS INTEGER) AS month,
       m AS month_start,
       CAST(coalesce(sum(r), 0) AS DOUBLE) AS gross_revenue,
       CAST(coalesce(sum(r) FILTER (WHERE order_status = 'delivered'), 0) AS DOUBLE) AS net_revenue,
       count(*) AS gross_orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS net_orders,
       CASE WHEN count(*) FILTER (WHERE order_status = 'delivered') = 0 THEN 0.0
            ELSE CAST(coalesce(sum(r) FILTER (WHERE order_status = 'delivered'), 0) AS DOUBLE)
                 / count(*) FILTER (WHERE order_status = 'delivered') END AS aov
FROM o
GROUP BY m
ORDER BY m
