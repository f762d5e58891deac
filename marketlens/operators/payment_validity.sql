-- Non-positive payments: counts, shares, value and affected orders.
WITH s AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE payment_value <= 0) AS invalid,
           count(*) FILTER (WHERE payment_value > 0) AS positive,
           coalesce(sum(payment_value) FILTER (WHERE payment_value <= 0), 0) AS iv,
           sum(payment_value) AS allv,
           count(DISTINCT order_id) FILTER (WHERE payment_value <= 0) AS affected
    FROM raw_payments
)
SELECT total AS total_payments, invalid AS invalid_payments, total - invalid AS valid_payments,
       positive AS positive_payments,
       ((20000 * invalid + total) // (2 * total)) / 100.0 AS invalid_pct,
       ((20000 * (total - invalid) + total) // (2 * total)) / 100.0 AS valid_pct,
       CAST(iv AS DOUBLE) AS invalid_value,
       CASE WHEN allv = 0 OR allv IS NULL THEN NULL
            ELSE CAST(round(CAST(iv AS DECIMAL(38,2)) * 100 / CAST(allv AS DECIMAL(38,2)), 4) AS DOUBLE) END AS invalid_value_share_pct,
       affected AS affected_orders
FROM s
