-- Overall status mix.
WITH s AS (SELECT order_status, count(*) AS n FROM raw_orders GROUP BY order_status),
t AS (SELECT sum(n) AS t FROM s)
SELECT order_status, n AS order_count, ((20000 * n + t) // (2 * t)) / 100.0 AS percentage FROM s, t
