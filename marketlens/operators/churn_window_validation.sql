-- Kaplan-Meier estimate of the days from one purchase date to the next.
WITH bought AS (
    SELECT DISTINCT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS day
    FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
),
wait AS (
    SELECT coalesce(lead(day) OVER w, (SELECT max(day) FROM bought)) - day AS days, lead(day) OVER w IS NOT NULL AS ended
    FROM bought WINDOW w AS (PARTITION BY person ORDER BY day)
),
d AS (
    SELECT n AS silent_days, (SELECT count(*) FROM wait WHERE days >= n) AS waiting,
           (SELECT count(*) FROM wait WHERE days = n AND ended) AS returns
    FROM (SELECT unnest(range((SELECT max(days) + 1 FROM wait))) AS n)
),
s AS (SELECT *, product(1 - returns / waiting) OVER (ORDER BY silent_days) AS share FROM d)
SELECT CAST(silent_days AS INTEGER) AS silent_days, waiting, returns, share AS still_silent_share,
       1 - last_value(share) OVER (ORDER BY silent_days ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           / nullif(share, 0) AS later_return_share
FROM s
