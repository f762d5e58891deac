-- One address per person: most records, then latest purchase, then the address itself.
WITH last_ts AS (
    SELECT customer_id, max(order_purchase_timestamp) AS lt FROM raw_orders GROUP BY customer_id
),
per_addr AS (
    SELECT c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
           count(*) AS n, max(l.lt) AS lt
    FROM raw_customers c LEFT JOIN last_ts l ON c.customer_id = l.customer_id
    GROUP BY 1, 2, 3, 4
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY n DESC, lt DESC NULLS LAST, customer_zip_code_prefix NULLS LAST,
                 customer_city NULLS LAST, customer_state NULLS LAST) AS rn
    FROM per_addr
)
SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM ranked WHERE rn = 1
