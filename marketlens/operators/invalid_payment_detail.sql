-- First twenty non-positive payments with order status.
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value, o.order_status
FROM (SELECT * FROM raw_payments WHERE payment_value <= 0 ORDER BY order_id, payment_sequential LIMIT 20) p
LEFT JOIN raw_orders o ON p.order_id = o.order_id
