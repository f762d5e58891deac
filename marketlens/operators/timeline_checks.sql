-- Lifecycle times running backwards.
SELECT 'approval_before_purchase' AS check_name, count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS anomaly_rows FROM raw_orders
UNION ALL SELECT 'carrier_before_purchase', count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) FROM raw_orders
UNION ALL SELECT 'customer_delivery_before_purchase', count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM raw_orders
UNION ALL SELECT 'customer_delivery_before_carrier', count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) FROM raw_orders
UNION ALL SELECT 'estimated_delivery_before_purchase', count(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp) FROM raw_orders
UNION ALL SELECT 'carrier_before_approval', count(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at) FROM raw_orders
UNION ALL SELECT 'review_answer_before_creation', count(*) FILTER (WHERE review_answer_timestamp < review_creation_date) FROM raw_reviews
