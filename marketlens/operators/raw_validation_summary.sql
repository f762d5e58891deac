-- Nineteen closing checks of the raw layer.
WITH c AS (
    SELECT 'orders → customers' AS check_name, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_customers p WHERE p.customer_id = x.customer_id)) AS issue_count FROM raw_orders x
    UNION ALL SELECT 'order_items → orders', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = x.order_id)) FROM raw_order_items x
    UNION ALL SELECT 'order_items → products', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = x.product_id)) FROM raw_order_items x
    UNION ALL SELECT 'order_items → sellers', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_sellers p WHERE p.seller_id = x.seller_id)) FROM raw_order_items x
    UNION ALL SELECT 'payments → orders', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = x.order_id)) FROM raw_payments x
    UNION ALL SELECT 'reviews → orders', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = x.order_id)) FROM raw_reviews x
    UNION ALL SELECT 'orders_without_order_items', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = x.order_id)) FROM raw_orders x
    UNION ALL SELECT 'orders_without_payments', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_payments i WHERE i.order_id = x.order_id)) FROM raw_orders x
    UNION ALL SELECT 'review_score_domain', count(*) FILTER (WHERE review_score < 1 OR review_score > 5) FROM raw_reviews
    UNION ALL SELECT 'negative_payment_values', count(*) FILTER (WHERE payment_value < 0) FROM raw_payments
    UNION ALL SELECT 'negative_product_prices', count(*) FILTER (WHERE price < 0) FROM raw_order_items
    UNION ALL SELECT 'invalid_payment_installments', count(*) FILTER (WHERE payment_installments <= 0) FROM raw_payments
    UNION ALL SELECT 'approval_before_purchase', count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) FROM raw_orders
    UNION ALL SELECT 'carrier_before_purchase', count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) FROM raw_orders
    UNION ALL SELECT 'customer_delivery_before_purchase', count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM raw_orders
    UNION ALL SELECT 'customer_delivery_before_carrier', count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) FROM raw_orders
    UNION ALL SELECT 'estimated_delivery_before_purchase', count(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp) FROM raw_orders
    UNION ALL SELECT 'review_answer_before_creation', count(*) FILTER (WHERE review_answer_timestamp < review_creation_date) FROM raw_reviews
    UNION ALL SELECT 'payment_sequential_gaps', count(DISTINCT order_id) FILTER (WHERE step > 1) FROM (
        SELECT order_id, q - lag(q) OVER (PARTITION BY order_id ORDER BY q) AS step
        FROM (SELECT DISTINCT order_id, payment_sequential AS q FROM raw_payments WHERE payment_sequential IS NOT NULL))
)
SELECT check_name, issue_count, CASE WHEN issue_count = 0 THEN 'PASS' ELSE 'REVIEW' END AS status FROM c
