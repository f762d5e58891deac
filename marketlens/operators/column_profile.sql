-- Per raw column: type, non-NULL, NULL and exact distinct counts.
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(customer_id) AS non_null_count, count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_unique_id' AS column_name, 'string' AS data_type, count(customer_unique_id) AS non_null_count, count(*) - count(customer_unique_id) AS null_count, count(DISTINCT customer_unique_id) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'int' AS data_type, count(customer_zip_code_prefix) AS non_null_count, count(*) - count(customer_zip_code_prefix) AS null_count, count(DISTINCT customer_zip_code_prefix) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_city' AS column_name, 'string' AS data_type, count(customer_city) AS non_null_count, count(*) - count(customer_city) AS null_count, count(DISTINCT customer_city) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_state' AS column_name, 'string' AS data_type, count(customer_state) AS non_null_count, count(*) - count(customer_state) AS null_count, count(DISTINCT customer_state) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(order_id) AS non_null_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(customer_id) AS non_null_count, count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, 'string' AS data_type, count(order_status) AS non_null_count, count(*) - count(order_status) AS null_count, count(DISTINCT order_status) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(order_purchase_timestamp) AS non_null_count, count(*) - count(order_purchase_timestamp) AS null_count, count(DISTINCT order_purchase_timestamp) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, 'timestamp_ntz' AS data_type, count(order_approved_at) AS non_null_count, count(*) - count(order_approved_at) AS null_count, count(DISTINCT order_approved_at) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 'timestamp_ntz' AS data_type, count(order_delivered_carrier_date) AS non_null_count, count(*) - count(order_delivered_carrier_date) AS null_count, count(DISTINCT order_delivered_carrier_date) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 'timestamp_ntz' AS data_type, count(order_delivered_customer_date) AS non_null_count, count(*) - count(order_delivered_customer_date) AS null_count, count(DISTINCT order_delivered_customer_date) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 'timestamp_ntz' AS data_type, count(order_estimated_delivery_date) AS non_null_count, count(*) - count(order_estimated_delivery_date) AS null_count, count(DISTINCT order_estimated_delivery_date) AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(order_id) AS non_null_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, 'int' AS data_type, count(order_item_id) AS non_null_count, count(*) - count(order_item_id) AS null_count, count(DISTINCT order_item_id) AS distinct_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, 'string' AS data_type, count(product_id) AS non_null_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, count(seller_id) AS non_null_count, count(*) - count(seller_id) AS null_count, count(DISTINCT seller_id) AS distinct_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name, 'timestamp_ntz' AS data_type, count(shipping_limit_date) AS non_null_count, count(*) - count(shipping_limit_date) AS null_count, count(DISTINCT shipping_limit_date) AS distinct_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, 'decimal(12,2)' AS data_type, count(price) AS non_null_count, count(*) - count(price) AS null_count, count(DISTINCT price) AS distinct_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, 'decimal(12,2)' AS data_type, count(freight_value) AS non_null_count, count(*) - count(freight_value) AS null_count, count(DISTINCT freight_value) AS distinct_count FROM raw_order_items
UNION ALL
SELECT 'raw_payments' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(order_id) AS non_null_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_sequential' AS column_name, 'int' AS data_type, count(payment_sequential) AS non_null_count, count(*) - count(payment_sequential) AS null_count, count(DISTINCT payment_sequential) AS distinct_count FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_type' AS column_name, 'string' AS data_type, count(payment_type) AS non_null_count, count(*) - count(payment_type) AS null_count, count(DISTINCT payment_type) AS distinct_count FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_installments' AS column_name, 'int' AS data_type, count(payment_installments) AS non_null_count, count(*) - count(payment_installments) AS null_count, count(DISTINCT payment_installments) AS distinct_count FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_value' AS column_name, 'decimal(12,2)' AS data_type, count(payment_value) AS non_null_count, count(*) - count(payment_value) AS null_count, count(DISTINCT payment_value) AS distinct_count FROM raw_payments
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, 'string' AS data_type, count(product_id) AS non_null_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, count(product_category_name) AS non_null_count, count(*) - count(product_category_name) AS null_count, count(DISTINCT product_category_name) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name_length' AS column_name, 'int' AS data_type, count(product_name_length) AS non_null_count, count(*) - count(product_name_length) AS null_count, count(DISTINCT product_name_length) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_description_length' AS column_name, 'int' AS data_type, count(product_description_length) AS non_null_count, count(*) - count(product_description_length) AS null_count, count(DISTINCT product_description_length) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_photos_qty' AS column_name, 'int' AS data_type, count(product_photos_qty) AS non_null_count, count(*) - count(product_photos_qty) AS null_count, count(DISTINCT product_photos_qty) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, 'decimal(12,3)' AS data_type, count(product_weight_g) AS non_null_count, count(*) - count(product_weight_g) AS null_count, count(DISTINCT product_weight_g) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, 'decimal(12,2)' AS data_type, count(product_length_cm) AS non_null_count, count(*) - count(product_length_cm) AS null_count, count(DISTINCT product_length_cm) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, 'decimal(12,2)' AS data_type, count(product_height_cm) AS non_null_count, count(*) - count(product_height_cm) AS null_count, count(DISTINCT product_height_cm) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, 'decimal(12,2)' AS data_type, count(product_width_cm) AS non_null_count, count(*) - count(product_width_cm) AS null_count, count(DISTINCT product_width_cm) AS distinct_count FROM raw_products
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, count(seller_id) AS non_null_count, count(*) - count(seller_id) AS null_count, count(DISTINCT seller_id) AS distinct_count FROM raw_sellers
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'int' AS data_type, count(seller_zip_code_prefix) AS non_null_count, count(*) - count(seller_zip_code_prefix) AS null_count, count(DISTINCT seller_zip_code_prefix) AS distinct_count FROM raw_sellers
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_city' AS column_name, 'string' AS data_type, count(seller_city) AS non_null_count, count(*) - count(seller_city) AS null_count, count(DISTINCT seller_city) AS distinct_count FROM raw_sellers
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_state' AS column_name, 'string' AS data_type, count(seller_state) AS non_null_count, count(*) - count(seller_state) AS null_count, count(DISTINCT seller_state) AS distinct_count FROM raw_sellers
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_id' AS column_name, 'string' AS data_type, count(review_id) AS non_null_count, count(*) - count(review_id) AS null_count, count(DISTINCT review_id) AS distinct_count FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(order_id) AS non_null_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_score' AS column_name, 'int' AS data_type, count(review_score) AS non_null_count, count(*) - count(review_score) AS null_count, count(DISTINCT review_score) AS distinct_count FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_comment_title' AS column_name, 'string' AS data_type, count(review_comment_title) AS non_null_count, count(*) - count(review_comment_title) AS null_count, count(DISTINCT review_comment_title) AS distinct_count FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_comment_message' AS column_name, 'string' AS data_type, count(review_comment_message) AS non_null_count, count(*) - count(review_comment_message) AS null_count, count(DISTINCT review_comment_message) AS distinct_count FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_creation_date' AS column_name, 'timestamp_ntz' AS data_type, count(review_creation_date) AS non_null_count, count(*) - count(review_creation_date) AS null_count, count(DISTINCT review_creation_date) AS distinct_count FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(review_answer_timestamp) AS non_null_count, count(*) - count(review_answer_timestamp) AS null_count, count(DISTINCT review_answer_timestamp) AS distinct_count FROM raw_reviews
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'int' AS data_type, count(geolocation_zip_code_prefix) AS non_null_count, count(*) - count(geolocation_zip_code_prefix) AS null_count, count(DISTINCT geolocation_zip_code_prefix) AS distinct_count FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_lat' AS column_name, 'decimal(12,8)' AS data_type, count(geolocation_lat) AS non_null_count, count(*) - count(geolocation_lat) AS null_count, count(DISTINCT geolocation_lat) AS distinct_count FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_lng' AS column_name, 'decimal(12,8)' AS data_type, count(geolocation_lng) AS non_null_count, count(*) - count(geolocation_lng) AS null_count, count(DISTINCT geolocation_lng) AS distinct_count FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_city' AS column_name, 'string' AS data_type, count(geolocation_city) AS non_null_count, count(*) - count(geolocation_city) AS null_count, count(DISTINCT geolocation_city) AS distinct_count FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_state' AS column_name, 'string' AS data_type, count(geolocation_state) AS non_null_count, count(*) - count(geolocation_state) AS null_count, count(DISTINCT geolocation_state) AS distinct_count FROM raw_geolocation
UNION ALL
SELECT 'raw_category_translation' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, count(product_category_name) AS non_null_count, count(*) - count(product_category_name) AS null_count, count(DISTINCT product_category_name) AS distinct_count FROM raw_category_translation
UNION ALL
SELECT 'raw_category_translation' AS table_name, 'product_category_name_english' AS column_name, 'string' AS data_type, count(product_category_name_english) AS non_null_count, count(*) - count(product_category_name_english) AS null_count, count(DISTINCT product_category_name_english) AS distinct_count FROM raw_category_translation
