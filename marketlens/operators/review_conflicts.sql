-- Shared review ids whose copies disagree.
WITH g AS (
    SELECT review_id, count(DISTINCT order_id) AS d,
           count(DISTINCT review_score) AS score_variations,
           count(DISTINCT review_comment_title) AS title_variations,
           count(DISTINCT review_comment_message) AS message_variations,
           count(DISTINCT review_creation_date) AS creation_date_variations,
           count(DISTINCT review_answer_timestamp) AS answer_timestamp_variations
    FROM raw_reviews GROUP BY review_id
)
SELECT review_id, score_variations, title_variations, message_variations, creation_date_variations,
       answer_timestamp_variations
FROM g
WHERE d >= 2 AND greatest(score_variations, title_variations, message_variations,
                          creation_date_variations, answer_timestamp_variations) > 1
