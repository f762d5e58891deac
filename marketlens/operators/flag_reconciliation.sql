-- Flag counts of the facts beside documented counts.
WITH fo AS (
    SELECT o.* FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
f AS (
    SELECT 'timeline_anomaly_orders' AS check_name,
           count(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at
                            OR order_delivered_customer_date < order_delivered_carrier_date) AS flagged,
           CAST(1382 AS BIGINT) AS expected
    FROM fo
    UNION ALL
    SELECT 'installments_anomaly_payments', count(*) FILTER (WHERE payment_installments <= 0), CAST(2 AS BIGINT)
    FROM raw_payments WHERE order_id IN (SELECT order_id FROM fo)
)
SELECT check_name, flagged, expected, flagged = expected AS passed FROM f
