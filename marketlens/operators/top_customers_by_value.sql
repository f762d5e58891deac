-- The hundred customers with the highest delivered revenue.
WITH fo AS (
    SELECT o.*, c.customer_unique_id
    FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
),
fi AS (
    SELECT DISTINCT i.*
    FROM raw_order_items i
    WHERE i.order_id IN (SELECT order_id FROM fo)
      AND i.product_id IN (SELECT product_id FROM raw_products)
      AND i.seller_id IN (SELECT seller_id FROM raw_sellers)
),
per_order AS (
    SELECT fo.order_id, fo.customer_unique_id, CAST(fo.order_purchase_timestamp AS DATE) AS d,
           sum(fi.price + fi.freight_value) AS rev
    FROM fo JOIN fi ON fo.order_id = fi.order_id
    WHERE fo.order_status = 'delivered' AND fo.order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
),
p AS (SELECT customer_unique_id, count(*) AS n, sum(rev) AS rev, max(d) AS l FROM per_order GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, n DESC, customer_unique_id) AS INTEGER) AS position,
       customer_unique_id, CAST(rev AS DOUBLE) AS total_revenue, n AS total_orders, l AS last_purchase_date
FROM p WHERE rev IS NOT NULL
ORDER BY rev DESC, n DESC, customer_unique_id LIMIT 100
