-- Orders without a delivery date per status.
SELECT order_status, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_delivered_date
FROM raw_orders WHERE order_status IS NOT NULL GROUP BY order_status
