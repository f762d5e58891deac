-- Orders whose sorted payment sequence numbers skip a value.
WITH s AS (SELECT DISTINCT order_id, payment_sequential AS q FROM raw_payments WHERE payment_sequential IS NOT NULL),
l AS (SELECT order_id, q - lag(q) OVER (PARTITION BY order_id ORDER BY q) AS step FROM s)
SELECT 'payment_sequential_gaps' AS check_name, count(DISTINCT order_id) FILTER (WHERE step > 1) AS orders_with_gaps FROM l
