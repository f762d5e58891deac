-- Surplus rows over all columns and over the key.
SELECT 'raw_customers' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS full_row_duplicates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_customers)) AS key_duplicates FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM raw_orders)) FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM raw_order_items)) FROM raw_order_items
UNION ALL SELECT 'raw_payments', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_payments)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM raw_payments)) FROM raw_payments
UNION ALL SELECT 'raw_products', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_products)) FROM raw_products
UNION ALL SELECT 'raw_sellers', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM raw_sellers)) FROM raw_sellers
UNION ALL SELECT 'raw_reviews', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_reviews)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM raw_reviews)) FROM raw_reviews
UNION ALL SELECT 'raw_geolocation', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)), NULL FROM raw_geolocation
UNION ALL SELECT 'raw_category_translation', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_category_translation)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM raw_category_translation)) FROM raw_category_translation
