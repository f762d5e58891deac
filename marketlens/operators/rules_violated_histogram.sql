-- Orders breaking exactly k lifecycle rules.
WITH k AS (
    SELECT CAST(coalesce(order_purchase_timestamp > order_approved_at, false) AS INT)
         + CAST(coalesce(order_approved_at > order_delivered_carrier_date, false) AS INT)
         + CAST(coalesce(order_delivered_carrier_date > order_delivered_customer_date, false) AS INT)
         + CAST(coalesce(order_purchase_timestamp > order_delivered_customer_date, false) AS INT) AS k
    FROM raw_orders
)
SELECT CAST(k AS INTEGER) AS rules_violated, count(*) AS orders FROM k WHERE k > 0 GROUP BY k
