-- The twenty people with the most customer records.
SELECT customer_unique_id, count(*) AS source_customer_records
FROM raw_customers GROUP BY customer_unique_id HAVING count(*) > 1
ORDER BY source_customer_records DESC, customer_unique_id LIMIT 20
