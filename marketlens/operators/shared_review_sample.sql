-- First ten rows of reviews shared between orders.
SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
FROM raw_reviews
WHERE review_id IN (SELECT review_id FROM raw_reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2)
ORDER BY review_id, order_id LIMIT 10
