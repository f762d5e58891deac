-- False and true counts of both anomaly flags.
WITH fo AS (
    SELECT o.*, coalesce(order_delivered_carrier_date < order_approved_at, false)
                OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS flag
    FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
fp AS (
    SELECT coalesce(payment_installments <= 0, false) AS flag FROM raw_payments
    WHERE order_id IN (SELECT order_id FROM fo)
)
SELECT 'has_timeline_anomaly' AS flag_name, false AS flag_value, count(*) FILTER (WHERE NOT flag) AS row_count FROM fo
UNION ALL SELECT 'has_timeline_anomaly', true, count(*) FILTER (WHERE flag) FROM fo
UNION ALL SELECT 'has_installments_anomaly', false, count(*) FILTER (WHERE NOT flag) FROM fp
UNION ALL SELECT 'has_installments_anomaly', true, count(*) FILTER (WHERE flag) FROM fp
