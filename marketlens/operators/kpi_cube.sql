-- Delivered revenue, orders and average order value by every subset of month, category and city.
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
dimc AS (
    SELECT customer_unique_id, customer_city, customer_state FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_unique_id
            ORDER BY n DESC, lt DESC NULLS LAST, customer_zip_code_prefix NULLS LAST,
                     customer_city NULLS LAST, customer_state NULLS LAST) AS rn
        FROM (
            SELECT c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
                   count(*) AS n, max(l.lt) AS lt
            FROM raw_customers c LEFT JOIN (
                SELECT customer_id, max(order_purchase_timestamp) AS lt FROM raw_orders GROUP BY 1) l
              ON c.customer_id = l.customer_id
            GROUP BY 1, 2, 3, 4)) WHERE rn = 1
),
r AS (
    SELECT CAST(date_trunc('month', fo.order_purchase_timestamp) AS DATE) AS month_start,
           CASE WHEN fi.order_id IS NOT NULL
                THEN coalesce(t.product_category_name_english, 'Uncategorized') END AS category_name,
           dc.customer_city, dc.customer_state, fo.order_id, fi.order_id IS NOT NULL AS has_item,
           fi.price + fi.freight_value AS rev
    FROM fo LEFT JOIN fi ON fi.order_id = fo.order_id
    LEFT JOIN raw_products pr ON fi.product_id = pr.product_id
    LEFT JOIN raw_category_translation t ON pr.product_category_name = t.product_category_name
    LEFT JOIN dimc dc ON fo.customer_unique_id = dc.customer_unique_id
    WHERE fo.order_status = 'delivered'
),
g AS (
    SELECT grouping(month_start) = 1 AS all_months, month_start,
           grouping(category_name) = 1 AS all_categories, category_name,
           grouping(customer_city) = 1 AS all_cities, customer_city, customer_state,
           CAST(coalesce(sum(rev), 0) AS DOUBLE) AS net_revenue, count(DISTINCT order_id) AS net_orders,
           bool_or(has_item) AS has_item
    FROM r
    GROUP BY GROUPING SETS (
        (month_start, category_name, customer_city, customer_state), (month_start, category_name),
        (category_name, customer_city, customer_state), (category_name),
        (month_start, customer_city, customer_state), (month_start), (customer_city, customer_state), ())
)
SELECT all_months, month_start, all_categories, category_name, all_cities, customer_city, customer_state,
       net_revenue, net_orders, net_revenue / net_orders AS aov
FROM g WHERE net_orders > 0 AND (all_categories OR has_item)
