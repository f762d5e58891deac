-- Lenient and strict value-domain rules.
SELECT 'review_score_out_of_range' AS check_name, count(*) FILTER (WHERE review_score < 1 OR review_score > 5) AS invalid_rows FROM raw_reviews
UNION ALL SELECT 'review_score_missing_or_out_of_range', count(*) FILTER (WHERE review_score IS NULL OR review_score < 1 OR review_score > 5) FROM raw_reviews
UNION ALL SELECT 'payment_value_negative', count(*) FILTER (WHERE payment_value < 0) FROM raw_payments
UNION ALL SELECT 'installments_non_positive', count(*) FILTER (WHERE payment_installments <= 0) FROM raw_payments
UNION ALL SELECT 'payment_value_non_positive', count(*) FILTER (WHERE payment_value <= 0) FROM raw_payments
UNION ALL SELECT 'price_negative', count(*) FILTER (WHERE price < 0) FROM raw_order_items
UNION ALL SELECT 'freight_negative', count(*) FILTER (WHERE freight_value < 0) FROM raw_order_items
UNION ALL SELECT 'price_non_positive', count(*) FILTER (WHERE price <= 0) FROM raw_order_items
