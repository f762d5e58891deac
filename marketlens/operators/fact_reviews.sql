-- Reviews of fact orders copied one to one.
SELECT r.review_id, r.order_id, r.review_score, r.review_comment_title, r.review_comment_message,
       r.review_creation_date, r.review_answer_timestamp
FROM raw_reviews r
WHERE r.order_id IN (SELECT o.order_id FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id)
