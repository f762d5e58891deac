-- Size in hours of the two main inversions.
WITH s AS (
    SELECT 'approval_after_carrier' AS anomaly_type,
           epoch_us(order_approved_at - order_delivered_carrier_date) / 3600000000.0 AS h
    FROM raw_orders WHERE order_approved_at > order_delivered_carrier_date
    UNION ALL
    SELECT 'carrier_after_delivery',
           epoch_us(order_delivered_carrier_date - order_delivered_customer_date) / 3600000000.0
    FROM raw_orders WHERE order_delivered_carrier_date > order_delivered_customer_date
),
types AS (SELECT * FROM (VALUES ('approval_after_carrier'), ('carrier_after_delivery')) t(anomaly_type)),
agg AS (
    SELECT anomaly_type, count(*) AS n, avg(h) AS mean, stddev_samp(h) AS std, min(h) AS mn,
           quantile_cont(h, 0.25) AS p25, quantile_cont(h, 0.5) AS p50, quantile_cont(h, 0.75) AS p75, max(h) AS mx
    FROM s GROUP BY anomaly_type
)
SELECT t.anomaly_type, coalesce(a.n, 0) AS count,
       CAST(round(CAST(a.mean AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean,
       CAST(round(CAST(a.std AS DECIMAL(38,10)), 2) AS DOUBLE) AS std,
       CAST(round(CAST(a.mn AS DECIMAL(38,10)), 2) AS DOUBLE) AS min,
       CAST(round(CAST(a.p25 AS DECIMAL(38,10)), 2) AS DOUBLE) AS p25,
       CAST(round(CAST(a.p50 AS DECIMAL(38,10)), 2) AS DOUBLE) AS p50,
       CAST(round(CAST(a.p75 AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75,
       CAST(round(CAST(a.mx AS DECIMAL(38,10)), 2) AS DOUBLE) AS max
FROM types t LEFT JOIN agg a ON t.anomaly_type = a.anomaly_type
