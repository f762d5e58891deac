-- The five orders with the smallest ids.
SELECT * FROM raw_orders ORDER BY order_id LIMIT 5
