-- Row counts of the raw and analytics tables beside the documented sizes.
WITH fo AS (
    SELECT o.* FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
c AS (
    SELECT 'raw_customers' AS table_name, count(*) AS actual_rows, 99441 AS expected_rows FROM raw_customers
    UNION ALL SELECT 'raw_orders', count(*), 99441 FROM raw_orders
    UNION ALL SELECT 'raw_order_items', count(*), 112650 FROM raw_order_items
    UNION ALL SELECT 'raw_payments', count(*), 103886 FROM raw_payments
    UNION ALL SELECT 'raw_products', count(*), 32951 FROM raw_products
    UNION ALL SELECT 'raw_sellers', count(*), 3095 FROM raw_sellers
    UNION ALL SELECT 'raw_reviews', count(*), 99224 FROM raw_reviews
    UNION ALL SELECT 'raw_geolocation', count(*), 1000163 FROM raw_geolocation
    UNION ALL SELECT 'raw_category_translation', count(*), 71 FROM raw_category_translation
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_unique_id), 96096 FROM raw_customers
    UNION ALL SELECT 'dim_product', count(*), 32951 FROM raw_products
    UNION ALL SELECT 'dim_seller', count(*), 3095 FROM raw_sellers
    UNION ALL SELECT 'fact_orders', count(*), 99441 FROM fo
    UNION ALL SELECT 'fact_order_items', count(*), 112650 FROM (
        SELECT DISTINCT * FROM raw_order_items
        WHERE order_id IN (SELECT order_id FROM fo) AND product_id IN (SELECT product_id FROM raw_products)
          AND seller_id IN (SELECT seller_id FROM raw_sellers))
    UNION ALL SELECT 'fact_payments', count(*), 103886 FROM raw_payments WHERE order_id IN (SELECT order_id FROM fo)
    UNION ALL SELECT 'fact_reviews', count(*), 99224 FROM raw_reviews WHERE order_id IN (SELECT order_id FROM fo)
)
SELECT table_name, actual_rows, CAST(expected_rows AS BIGINT) AS expected_rows, actual_rows = expected_rows AS passed FROM c
