-- Rows and columns of every raw table.
SELECT 'raw_customers' AS dataset, count(*) AS rows, 5 AS columns FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*), 8 FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*), 7 FROM raw_order_items
UNION ALL SELECT 'raw_payments', count(*), 5 FROM raw_payments
UNION ALL SELECT 'raw_products', count(*), 9 FROM raw_products
UNION ALL SELECT 'raw_sellers', count(*), 4 FROM raw_sellers
UNION ALL SELECT 'raw_reviews', count(*), 7 FROM raw_reviews
UNION ALL SELECT 'raw_geolocation', count(*), 5 FROM raw_geolocation
UNION ALL SELECT 'raw_category_translation', count(*), 2 FROM raw_category_translation
