-- Per product in delivered orders: revenue, units, orders, average price and ranks.
WITH fo AS (
    SELECT o.* FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
fi AS (
    SELECT DISTINCT i.*
    FROM raw_order_items i
    WHERE i.order_id IN (SELECT order_id FROM fo)
      AND i.product_id IN (SELECT product_id FROM raw_products)
      AND i.seller_id IN (SELECT seller_id FROM raw_sellers)
),
di AS (
    SELECT fi.* FROM fi JOIN fo ON fi.order_id = fo.order_id WHERE fo.order_status = 'delivered'
),
p AS (
    SELECT product_id, sum(price + freight_value) AS rev, count(*) AS units,
           count(DISTINCT order_id) AS orders, sum(price) AS price_sum
    FROM di GROUP BY product_id
)
SELECT p.product_id,
       coalesce(t.product_category_name_english, 'Uncategorized') AS category_name,
       CAST(p.rev AS DOUBLE) AS net_revenue,
       p.units AS units_sold,
       p.orders AS orders_containing_product,
       CAST(p.price_sum AS DOUBLE) / p.units AS avg_selling_price,
       CAST(rank() OVER (ORDER BY p.rev DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY p.units DESC) AS INTEGER) AS units_rank
FROM p
LEFT JOIN raw_products pr ON p.product_id = pr.product_id
LEFT JOIN raw_category_translation t ON pr.product_category_name = t.product_category_name
