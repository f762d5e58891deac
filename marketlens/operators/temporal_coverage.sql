-- Earliest and latest order and review timestamps.
SELECT 'order_purchase_timestamp' AS column_name, min(order_purchase_timestamp) AS min_value, max(order_purchase_timestamp) AS max_value FROM raw_orders
UNION ALL SELECT 'order_approved_at', min(order_approved_at), max(order_approved_at) FROM raw_orders
UNION ALL SELECT 'order_delivered_carrier_date', min(order_delivered_carrier_date), max(order_delivered_carrier_date) FROM raw_orders
UNION ALL SELECT 'order_delivered_customer_date', min(order_delivered_customer_date), max(order_delivered_customer_date) FROM raw_orders
UNION ALL SELECT 'order_estimated_delivery_date', min(order_estimated_delivery_date), max(order_estimated_delivery_date) FROM raw_orders
UNION ALL SELECT 'review_creation_date', min(review_creation_date), max(review_creation_date) FROM raw_reviews
UNION ALL SELECT 'review_answer_timestamp', min(review_answer_timestamp), max(review_answer_timestamp) FROM raw_reviews
