-- Orders without items or payments, customer records without orders.
SELECT 'orders_without_order_items' AS check_name,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM raw_order_items WHERE order_id IS NOT NULL)) AS affected_count
FROM raw_orders
UNION ALL
SELECT 'orders_without_payments',
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM raw_payments WHERE order_id IS NOT NULL))
FROM raw_orders
UNION ALL
SELECT 'customers_without_orders',
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM raw_orders WHERE customer_id IS NOT NULL))
FROM raw_customers
