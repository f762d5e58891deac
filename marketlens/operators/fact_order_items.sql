-- Distinct items of fact orders whose product and seller exist.
SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
       i.price, i.freight_value
FROM raw_order_items i
WHERE i.order_id IN (SELECT o.order_id FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id)
  AND i.product_id IN (SELECT product_id FROM raw_products)
  AND i.seller_id IN (SELECT seller_id FROM raw_sellers)
