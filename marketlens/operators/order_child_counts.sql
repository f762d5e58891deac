-- Distinct items, payments and reviews per order.
SELECT o.order_id, o.order_status,
       (SELECT count(DISTINCT order_item_id) FROM raw_order_items i WHERE i.order_id = o.order_id) AS order_item_count,
       (SELECT count(DISTINCT payment_sequential) FROM raw_payments p WHERE p.order_id = o.order_id) AS payment_count,
       (SELECT count(DISTINCT review_id) FROM raw_reviews r WHERE r.order_id = o.order_id) AS review_count
FROM raw_orders o
