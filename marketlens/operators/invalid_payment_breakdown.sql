-- Non-positive payments by type and by order status.
SELECT 'payment_type' AS dimension, payment_type AS value, count(*) AS payments
FROM raw_payments WHERE payment_value <= 0 AND payment_type IS NOT NULL GROUP BY payment_type
UNION ALL
SELECT 'order_status', o.order_status, count(*)
FROM raw_payments p JOIN raw_orders o ON p.order_id = o.order_id
WHERE p.payment_value <= 0 AND o.order_status IS NOT NULL GROUP BY o.order_status
