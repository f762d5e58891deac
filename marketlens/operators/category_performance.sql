-- Per English category, delivered orders: revenue, units, orders, share and rank.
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
    SELECT fi.*, coalesce(t.product_category_name_english, 'Uncategorized') AS category_name
    FROM fi JOIN fo ON fi.order_id = fo.order_id
    JOIN raw_products pr ON fi.product_id = pr.product_id
    LEFT JOIN raw_category_translation t ON pr.product_category_name = t.product_category_name
    WHERE fo.order_status = 'delivered'
),
c AS (
    SELECT category_name, sum(price + freight_value) AS rev, count(*) AS units,
           count(DISTINCT order_id) AS orders,
           CAST(coalesce(sum(price + freight_value), 0) * 100 AS HUGEINT) AS cents
    FROM di GROUP BY category_name
),
tot AS (SELECT sum(cents) AS tc FROM c)
SELECT category_name, CAST(rev AS DOUBLE) AS net_revenue, units AS units_sold, orders,
       CASE WHEN tc = 0 OR tc IS NULL THEN NULL
            ELSE ((20000 * cents + tc) // (2 * tc)) / 100.0 END AS category_revenue_share_pct,
       CAST(rank() OVER (ORDER BY rev DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM c, tot
