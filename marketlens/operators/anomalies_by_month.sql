-- Orders approved after carrier pickup, per purchase month.
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start, count(*) AS orders
FROM raw_orders
WHERE order_approved_at > order_delivered_carrier_date AND order_purchase_timestamp IS NOT NULL
GROUP BY 1
