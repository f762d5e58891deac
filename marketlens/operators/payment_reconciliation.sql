-- Item value beside total paid, per non-positive payment.
WITH iv AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS v
    FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id
),
pv AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS v FROM raw_payments GROUP BY order_id)
SELECT p.order_id, p.payment_sequential, p.payment_type, CAST(p.payment_value AS DOUBLE) AS payment_value,
       o.order_status, CAST(iv.v AS DOUBLE) AS order_value, CAST(pv.v AS DOUBLE) AS total_payment_value
FROM raw_payments p
LEFT JOIN raw_orders o ON p.order_id = o.order_id
LEFT JOIN iv ON p.order_id = iv.order_id
LEFT JOIN pv ON p.order_id = pv.order_id
WHERE p.payment_value <= 0
