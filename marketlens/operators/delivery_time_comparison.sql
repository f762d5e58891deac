-- Whole days from purchase to delivery, normal vs anomalous.
WITH d AS (
    SELECT floor(epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0) AS days,
           CASE WHEN coalesce(order_purchase_timestamp > order_approved_at, false)
                  OR coalesce(order_approved_at > order_delivered_carrier_date, false)
                  OR coalesce(order_delivered_carrier_date > order_delivered_customer_date, false)
                  OR coalesce(order_purchase_timestamp > order_delivered_customer_date, false)
                THEN 'Timeline Anomaly' ELSE 'Normal' END AS group_name
    FROM raw_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
),
g AS (SELECT * FROM (VALUES ('Normal'), ('Timeline Anomaly')) t(group_name)),
a AS (SELECT group_name, count(*) AS n, avg(days) AS m, quantile_cont(days, 0.5) AS med FROM d GROUP BY group_name)
SELECT g.group_name, coalesce(a.n, 0) AS orders,
       CAST(round(CAST(a.m AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_days, CAST(a.med AS DOUBLE) AS median_days
FROM g LEFT JOIN a ON g.group_name = a.group_name
