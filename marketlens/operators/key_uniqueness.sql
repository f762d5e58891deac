-- Key values held by several rows, per keyed raw table.
WITH g AS (
    SELECT 'raw_customers.customer_id' AS check_name, count(*) AS n FROM raw_customers GROUP BY customer_id
    UNION ALL SELECT 'raw_orders.order_id', count(*) FROM raw_orders GROUP BY order_id
    UNION ALL SELECT 'raw_order_items.(order_id, order_item_id)', count(*) FROM raw_order_items GROUP BY order_id, order_item_id
    UNION ALL SELECT 'raw_payments.(order_id, payment_sequential)', count(*) FROM raw_payments GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'raw_products.product_id', count(*) FROM raw_products GROUP BY product_id
    UNION ALL SELECT 'raw_sellers.seller_id', count(*) FROM raw_sellers GROUP BY seller_id
    UNION ALL SELECT 'raw_reviews.(review_id, order_id)', count(*) FROM raw_reviews GROUP BY review_id, order_id
    UNION ALL SELECT 'raw_category_translation.product_category_name', count(*) FROM raw_category_translation GROUP BY product_category_name
)
SELECT check_name, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM g GROUP BY check_name
