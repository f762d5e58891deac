-- Non-NULL counts of chosen columns beside table totals.
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS total_rows, count(order_purchase_timestamp) AS present_rows FROM raw_orders
UNION ALL SELECT 'raw_orders', 'order_approved_at', count(*), count(order_approved_at) FROM raw_orders
UNION ALL SELECT 'raw_orders', 'order_delivered_carrier_date', count(*), count(order_delivered_carrier_date) FROM raw_orders
UNION ALL SELECT 'raw_orders', 'order_delivered_customer_date', count(*), count(order_delivered_customer_date) FROM raw_orders
UNION ALL SELECT 'raw_orders', 'order_estimated_delivery_date', count(*), count(order_estimated_delivery_date) FROM raw_orders
UNION ALL SELECT 'raw_reviews', 'review_score', count(*), count(review_score) FROM raw_reviews
UNION ALL SELECT 'raw_reviews', 'review_comment_title', count(*), count(review_comment_title) FROM raw_reviews
UNION ALL SELECT 'raw_reviews', 'review_comment_message', count(*), count(review_comment_message) FROM raw_reviews
UNION ALL SELECT 'raw_products', 'product_category_name', count(*), count(product_category_name) FROM raw_products
UNION ALL SELECT 'raw_products', 'product_weight_g', count(*), count(product_weight_g) FROM raw_products
UNION ALL SELECT 'raw_products', 'product_length_cm', count(*), count(product_length_cm) FROM raw_products
UNION ALL SELECT 'raw_products', 'product_height_cm', count(*), count(product_height_cm) FROM raw_products
UNION ALL SELECT 'raw_products', 'product_width_cm', count(*), count(product_width_cm) FROM raw_products
