-- Fact orders paid with more than one payment record.
WITH fp AS (
    SELECT p.* FROM raw_payments p
    WHERE p.order_id IN (SELECT o.order_id FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id)
)
SELECT 'orders_with_multiple_payments' AS check_name, count(*) AS affected_orders
FROM (SELECT order_id FROM fp GROUP BY order_id HAVING count(*) >= 2)
