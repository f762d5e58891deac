-- NULL counts of raw key and required columns.
SELECT 'raw_customers.customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM raw_customers
UNION ALL SELECT 'raw_customers.customer_unique_id', count(*) FILTER (WHERE customer_unique_id IS NULL) FROM raw_customers
UNION ALL SELECT 'raw_orders.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM raw_orders
UNION ALL SELECT 'raw_orders.customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM raw_orders
UNION ALL SELECT 'raw_order_items.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_order_items.order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_order_items.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_order_items.seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM raw_order_items
UNION ALL SELECT 'raw_payments.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM raw_payments
UNION ALL SELECT 'raw_payments.payment_sequential', count(*) FILTER (WHERE payment_sequential IS NULL) FROM raw_payments
UNION ALL SELECT 'raw_products.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM raw_products
UNION ALL SELECT 'raw_sellers.seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM raw_sellers
UNION ALL SELECT 'raw_reviews.review_id', count(*) FILTER (WHERE review_id IS NULL) FROM raw_reviews
UNION ALL SELECT 'raw_reviews.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM raw_reviews
