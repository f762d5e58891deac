-- Orders of known customer records, keyed to the person, with the timeline flag.
SELECT o.order_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date,
       coalesce(o.order_delivered_carrier_date < o.order_approved_at, false)
         OR coalesce(o.order_delivered_customer_date < o.order_delivered_carrier_date, false)
         AS has_timeline_anomaly
FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
