-- Share of payment value on anomalous orders.
WITH bad AS (
    SELECT DISTINCT order_id FROM raw_orders
    WHERE order_purchase_timestamp > order_approved_at OR order_approved_at > order_delivered_carrier_date
       OR order_delivered_carrier_date > order_delivered_customer_date OR order_purchase_timestamp > order_delivered_customer_date
),
s AS (
    SELECT coalesce(sum(payment_value) FILTER (WHERE order_id IN (SELECT order_id FROM bad)), 0) AS a,
           coalesce(sum(payment_value), 0) AS t
    FROM raw_payments
)
SELECT CAST(a AS DOUBLE) AS anomalous_value, CAST(t AS DOUBLE) AS total_value,
       CASE WHEN t = 0 THEN NULL
            ELSE CAST(round(CAST(a AS DECIMAL(38,2)) * 100 / CAST(t AS DECIMAL(38,2)), 2) AS DOUBLE) END AS percent
FROM s
