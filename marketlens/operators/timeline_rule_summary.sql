-- Violations of the four lifecycle rules.
WITH t AS (SELECT count(*) AS t FROM raw_orders),
v AS (
    SELECT 'purchase_after_approval' AS rule, count(*) FILTER (WHERE order_purchase_timestamp > order_approved_at) AS n FROM raw_orders
    UNION ALL SELECT 'approval_after_carrier', count(*) FILTER (WHERE order_approved_at > order_delivered_carrier_date) FROM raw_orders
    UNION ALL SELECT 'carrier_after_delivery', count(*) FILTER (WHERE order_delivered_carrier_date > order_delivered_customer_date) FROM raw_orders
    UNION ALL SELECT 'purchase_after_delivery', count(*) FILTER (WHERE order_purchase_timestamp > order_delivered_customer_date) FROM raw_orders
)
SELECT rule, n AS violations, CASE WHEN t = 0 THEN NULL ELSE ((20000 * n + t) // (2 * t)) / 100.0 END AS percent FROM v, t
