-- Payments with non-positive installments.
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value, o.order_status,
       p.order_id IN (SELECT order_id FROM raw_payments WHERE payment_value <= 0) AS shares_order_with_invalid_payment
FROM raw_payments p LEFT JOIN raw_orders o ON p.order_id = o.order_id
WHERE p.payment_installments <= 0
