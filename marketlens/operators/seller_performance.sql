-- Per seller with delivered sales: state, revenue, units, orders and revenue rank.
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
s AS (
    SELECT fi.seller_id, sum(price + freight_value) AS rev, count(*) AS units,
           count(DISTINCT fi.order_id) AS orders
    FROM fi JOIN fo ON fi.order_id = fo.order_id
    WHERE fo.order_status = 'delivered'
    GROUP BY fi.seller_id
)
SELECT s.seller_id, rs.seller_state, CAST(s.rev AS DOUBLE) AS net_revenue,
       s.units AS units_sold, s.orders,
       CAST(rank() OVER (ORDER BY s.rev DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM s LEFT JOIN raw_sellers rs ON s.seller_id = rs.seller_id
