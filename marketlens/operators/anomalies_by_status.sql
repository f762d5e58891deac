-- Status mix of anomalous orders and of the two main inversions.
WITH f AS (
    SELECT order_status,
           coalesce(order_purchase_timestamp > order_approved_at, false)
           OR coalesce(order_approved_at > order_delivered_carrier_date, false)
           OR coalesce(order_delivered_carrier_date > order_delivered_customer_date, false)
           OR coalesce(order_purchase_timestamp > order_delivered_customer_date, false) AS any_rule,
           coalesce(order_approved_at > order_delivered_carrier_date, false) AS aac,
           coalesce(order_delivered_carrier_date > order_delivered_customer_date, false) AS cad
    FROM raw_orders WHERE order_status IS NOT NULL
)
SELECT 'any_rule' AS scope, order_status, count(*) AS orders FROM f WHERE any_rule GROUP BY order_status
UNION ALL SELECT 'approval_after_carrier', order_status, count(*) FROM f WHERE aac GROUP BY order_status
UNION ALL SELECT 'carrier_after_delivery', order_status, count(*) FROM f WHERE cad GROUP BY order_status
