-- Payment records per order, for non-positive payment records.
WITH n AS (SELECT order_id, count(*) AS n FROM raw_payments GROUP BY order_id)
SELECT n.n AS payment_records, count(*) AS records
FROM raw_payments p JOIN n ON p.order_id = n.order_id
WHERE p.payment_value <= 0 GROUP BY n.n
