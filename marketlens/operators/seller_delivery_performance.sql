-- Per seller: delivered orders, late ones, median calendar-day delay against
-- the estimated date, and mean whole days from purchase to delivery.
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
d AS (
    SELECT order_id,
           CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS delay,
           floor(epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0) AS days
    FROM fo
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL
),
x AS (
    SELECT so.seller_id, d.delay, d.days
    FROM (SELECT DISTINCT seller_id, order_id FROM fi) so JOIN d ON d.order_id = so.order_id
)
SELECT x.seller_id, s.seller_state,
       count(*) AS delivered_orders,
       count(*) FILTER (WHERE delay > 0) AS late_orders,
       ((20000 * count(*) FILTER (WHERE delay > 0) + count(*)) // (2 * count(*))) / 100.0 AS late_share_pct,
       CAST(quantile_cont(delay, 0.5) AS DOUBLE) AS median_delay_days,
       avg(days) AS avg_delivery_days
FROM x LEFT JOIN raw_sellers s ON s.seller_id = x.seller_id
GROUP BY x.seller_id, s.seller_state
