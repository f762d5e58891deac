-- Orders without any item, per status.
SELECT 'orders_without_items_by_status' AS check_name, order_status, count(*) AS order_count
FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id)
GROUP BY order_status
