-- Total violations and distinct anomalous orders.
WITH k AS (
    SELECT CAST(coalesce(order_purchase_timestamp > order_approved_at, false) AS INT)
         + CAST(coalesce(order_approved_at > order_delivered_carrier_date, false) AS INT)
         + CAST(coalesce(order_delivered_carrier_date > order_delivered_customer_date, false) AS INT)
         + CAST(coalesce(order_purchase_timestamp > order_delivered_customer_date, false) AS INT) AS k
    FROM raw_orders
)
SELECT CAST(sum(k) AS BIGINT) AS violation_rows, count(*) FILTER (WHERE k > 0) AS unique_orders, count(*) AS total_orders,
       ((20000 * count(*) FILTER (WHERE k > 0) + count(*)) // (2 * count(*))) / 100.0 AS percent
FROM k
