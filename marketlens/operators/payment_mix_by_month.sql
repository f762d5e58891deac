-- Payments of known orders per purchase month, payment type and installment
-- band, with each cell's share of the month's payment value (half up, 2 places).
WITH fo AS (
    SELECT o.order_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start
    FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
p AS (
    SELECT fo.month_start, p.payment_type, p.order_id, p.payment_value,
           CASE WHEN p.payment_installments IS NULL OR p.payment_installments <= 0 THEN 'none or invalid'
                WHEN p.payment_installments = 1 THEN '1'
                WHEN p.payment_installments <= 3 THEN '2-3'
                WHEN p.payment_installments <= 6 THEN '4-6'
                WHEN p.payment_installments <= 12 THEN '7-12'
                ELSE 'over 12' END AS installment_band
    FROM raw_payments p JOIN fo ON fo.order_id = p.order_id
),
cells AS (
    SELECT month_start, payment_type, installment_band, count(*) AS payments,
           count(DISTINCT order_id) AS orders, sum(payment_value) AS v
    FROM p GROUP BY 1, 2, 3
),
shares AS (
    SELECT *, CAST(round(v * 100) AS HUGEINT) AS n,
           CAST(round(sum(v) OVER (PARTITION BY month_start) * 100) AS HUGEINT) AS d
    FROM cells
)
SELECT month_start, payment_type, installment_band, payments, orders,
       CAST(v AS DOUBLE) AS payment_value,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END AS value_share_pct
FROM shares
