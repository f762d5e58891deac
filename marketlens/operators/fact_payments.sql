-- Payments of fact orders with the installment flag.
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       coalesce(p.payment_installments <= 0, false) AS has_installments_anomaly
FROM raw_payments p
WHERE p.order_id IN (SELECT o.order_id FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id)
