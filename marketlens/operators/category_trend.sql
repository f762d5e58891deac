-- Delivered revenue, units and orders per purchase month and English category.
WITH fo AS (
    SELECT o.* FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
fi AS (
    SELECT DISTINCT i.*
    FROM raw_order_items i
    WHERE i.order_id IN (SELECT order_id FROM fo)
      AND i.product_id IN (SELECT product_id FROM raw_products)
      AND i.seller_id IN (SELECT seller_id FROM raw_sellers)
)
SELECT CAST(date_trunc('month', fo.order_purchase_timestamp) AS DATE) AS month_start,
       coalesce(t.product_category_name_english, 'Uncategorized') AS category_name,
       CAST(sum(fi.price + fi.freight_value) AS DOUBLE) AS net_revenue,
       count(*) AS units_sold,
       count(DISTINCT fi.order_id) AS orders
FROM fi JOIN fo ON fi.order_id = fo.order_id
JOIN raw_products pr ON fi.product_id = pr.product_id
LEFT JOIN raw_category_translation t ON pr.product_category_name = t.product_category_name
WHERE fo.order_status = 'delivered' AND fo.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
