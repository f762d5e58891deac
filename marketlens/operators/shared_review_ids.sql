-- Review ids attached to several orders.
WITH g AS (SELECT review_id, count(DISTINCT order_id) AS d, count(*) AS n FROM raw_reviews GROUP BY review_id)
SELECT count(*) FILTER (WHERE d >= 2) AS duplicated_review_id_count,
       CAST(coalesce(sum(n) FILTER (WHERE d >= 2), 0) AS BIGINT) AS affected_rows
FROM g
