-- Itemless orders in early statuses and orders without payments.
SELECT 'order_items' AS missing, order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at
FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id)
  AND order_status IN ('created', 'invoiced', 'shipped')
UNION ALL
SELECT 'payments', order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at
FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_payments p WHERE p.order_id = o.order_id)
