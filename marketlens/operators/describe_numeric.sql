-- Count, mean, sample deviation, min, exact quartiles and max of every numeric raw column.
SELECT 'raw_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(customer_zip_code_prefix) AS count, CAST(avg(customer_zip_code_prefix) AS DOUBLE) AS mean, stddev_samp(CAST(customer_zip_code_prefix AS DOUBLE)) AS std, CAST(min(customer_zip_code_prefix) AS DOUBLE) AS min, quantile_cont(CAST(customer_zip_code_prefix AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(customer_zip_code_prefix AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(customer_zip_code_prefix AS DOUBLE), 0.75) AS p75, CAST(max(customer_zip_code_prefix) AS DOUBLE) AS max FROM raw_customers
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, count(order_item_id) AS count, CAST(avg(order_item_id) AS DOUBLE) AS mean, stddev_samp(CAST(order_item_id AS DOUBLE)) AS std, CAST(min(order_item_id) AS DOUBLE) AS min, quantile_cont(CAST(order_item_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_item_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(order_item_id AS DOUBLE), 0.75) AS p75, CAST(max(order_item_id) AS DOUBLE) AS max FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, count(price) AS count, CAST(avg(price) AS DOUBLE) AS mean, stddev_samp(CAST(price AS DOUBLE)) AS std, CAST(min(price) AS DOUBLE) AS min, quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75, CAST(max(price) AS DOUBLE) AS max FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, count(freight_value) AS count, CAST(avg(freight_value) AS DOUBLE) AS mean, stddev_samp(CAST(freight_value AS DOUBLE)) AS std, CAST(min(freight_value) AS DOUBLE) AS min, quantile_cont(CAST(freight_value AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(freight_value AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(freight_value AS DOUBLE), 0.75) AS p75, CAST(max(freight_value) AS DOUBLE) AS max FROM raw_order_items
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_sequential' AS column_name, count(payment_sequential) AS count, CAST(avg(payment_sequential) AS DOUBLE) AS mean, stddev_samp(CAST(payment_sequential AS DOUBLE)) AS std, CAST(min(payment_sequential) AS DOUBLE) AS min, quantile_cont(CAST(payment_sequential AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(payment_sequential AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(payment_sequential AS DOUBLE), 0.75) AS p75, CAST(max(payment_sequential) AS DOUBLE) AS max FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_installments' AS column_name, count(payment_installments) AS count, CAST(avg(payment_installments) AS DOUBLE) AS mean, stddev_samp(CAST(payment_installments AS DOUBLE)) AS std, CAST(min(payment_installments) AS DOUBLE) AS min, quantile_cont(CAST(payment_installments AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(payment_installments AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(payment_installments AS DOUBLE), 0.75) AS p75, CAST(max(payment_installments) AS DOUBLE) AS max FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_value' AS column_name, count(payment_value) AS count, CAST(avg(payment_value) AS DOUBLE) AS mean, stddev_samp(CAST(payment_value AS DOUBLE)) AS std, CAST(min(payment_value) AS DOUBLE) AS min, quantile_cont(CAST(payment_value AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(payment_value AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(payment_value AS DOUBLE), 0.75) AS p75, CAST(max(payment_value) AS DOUBLE) AS max FROM raw_payments
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name_length' AS column_name, count(product_name_length) AS count, CAST(avg(product_name_length) AS DOUBLE) AS mean, stddev_samp(CAST(product_name_length AS DOUBLE)) AS std, CAST(min(product_name_length) AS DOUBLE) AS min, quantile_cont(CAST(product_name_length AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_name_length AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_name_length AS DOUBLE), 0.75) AS p75, CAST(max(product_name_length) AS DOUBLE) AS max FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_description_length' AS column_name, count(product_description_length) AS count, CAST(avg(product_description_length) AS DOUBLE) AS mean, stddev_samp(CAST(product_description_length AS DOUBLE)) AS std, CAST(min(product_description_length) AS DOUBLE) AS min, quantile_cont(CAST(product_description_length AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_description_length AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_description_length AS DOUBLE), 0.75) AS p75, CAST(max(product_description_length) AS DOUBLE) AS max FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_photos_qty' AS column_name, count(product_photos_qty) AS count, CAST(avg(product_photos_qty) AS DOUBLE) AS mean, stddev_samp(CAST(product_photos_qty AS DOUBLE)) AS std, CAST(min(product_photos_qty) AS DOUBLE) AS min, quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.75) AS p75, CAST(max(product_photos_qty) AS DOUBLE) AS max FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, count(product_weight_g) AS count, CAST(avg(product_weight_g) AS DOUBLE) AS mean, stddev_samp(CAST(product_weight_g AS DOUBLE)) AS std, CAST(min(product_weight_g) AS DOUBLE) AS min, quantile_cont(CAST(product_weight_g AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_weight_g AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_weight_g AS DOUBLE), 0.75) AS p75, CAST(max(product_weight_g) AS DOUBLE) AS max FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, count(product_length_cm) AS count, CAST(avg(product_length_cm) AS DOUBLE) AS mean, stddev_samp(CAST(product_length_cm AS DOUBLE)) AS std, CAST(min(product_length_cm) AS DOUBLE) AS min, quantile_cont(CAST(product_length_cm AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_length_cm AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_length_cm AS DOUBLE), 0.75) AS p75, CAST(max(product_length_cm) AS DOUBLE) AS max FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, count(product_height_cm) AS count, CAST(avg(product_height_cm) AS DOUBLE) AS mean, stddev_samp(CAST(product_height_cm AS DOUBLE)) AS std, CAST(min(product_height_cm) AS DOUBLE) AS min, quantile_cont(CAST(product_height_cm AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_height_cm AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_height_cm AS DOUBLE), 0.75) AS p75, CAST(max(product_height_cm) AS DOUBLE) AS max FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, count(product_width_cm) AS count, CAST(avg(product_width_cm) AS DOUBLE) AS mean, stddev_samp(CAST(product_width_cm AS DOUBLE)) AS std, CAST(min(product_width_cm) AS DOUBLE) AS min, quantile_cont(CAST(product_width_cm AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_width_cm AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_width_cm AS DOUBLE), 0.75) AS p75, CAST(max(product_width_cm) AS DOUBLE) AS max FROM raw_products
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(seller_zip_code_prefix) AS count, CAST(avg(seller_zip_code_prefix) AS DOUBLE) AS mean, stddev_samp(CAST(seller_zip_code_prefix AS DOUBLE)) AS std, CAST(min(seller_zip_code_prefix) AS DOUBLE) AS min, quantile_cont(CAST(seller_zip_code_prefix AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(seller_zip_code_prefix AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(seller_zip_code_prefix AS DOUBLE), 0.75) AS p75, CAST(max(seller_zip_code_prefix) AS DOUBLE) AS max FROM raw_sellers
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_score' AS column_name, count(review_score) AS count, CAST(avg(review_score) AS DOUBLE) AS mean, stddev_samp(CAST(review_score AS DOUBLE)) AS std, CAST(min(review_score) AS DOUBLE) AS min, quantile_cont(CAST(review_score AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(review_score AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(review_score AS DOUBLE), 0.75) AS p75, CAST(max(review_score) AS DOUBLE) AS max FROM raw_reviews
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(geolocation_zip_code_prefix) AS count, CAST(avg(geolocation_zip_code_prefix) AS DOUBLE) AS mean, stddev_samp(CAST(geolocation_zip_code_prefix AS DOUBLE)) AS std, CAST(min(geolocation_zip_code_prefix) AS DOUBLE) AS min, quantile_cont(CAST(geolocation_zip_code_prefix AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(geolocation_zip_code_prefix AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(geolocation_zip_code_prefix AS DOUBLE), 0.75) AS p75, CAST(max(geolocation_zip_code_prefix) AS DOUBLE) AS max FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_lat' AS column_name, count(geolocation_lat) AS count, CAST(avg(geolocation_lat) AS DOUBLE) AS mean, stddev_samp(CAST(geolocation_lat AS DOUBLE)) AS std, CAST(min(geolocation_lat) AS DOUBLE) AS min, quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.75) AS p75, CAST(max(geolocation_lat) AS DOUBLE) AS max FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'geolocation_lng' AS column_name, count(geolocation_lng) AS count, CAST(avg(geolocation_lng) AS DOUBLE) AS mean, stddev_samp(CAST(geolocation_lng AS DOUBLE)) AS std, CAST(min(geolocation_lng) AS DOUBLE) AS min, quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.75) AS p75, CAST(max(geolocation_lng) AS DOUBLE) AS max FROM raw_geolocation
