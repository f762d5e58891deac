-- Every spelling of a city with its records and the standard name of its group.
WITH r AS (
    SELECT customer_city AS city, customer_state AS state FROM raw_customers
    UNION ALL SELECT seller_city, seller_state FROM raw_sellers
    UNION ALL SELECT geolocation_city, geolocation_state FROM raw_geolocation
),
c AS (
    SELECT city, state, count(*) AS records,
           trim(regexp_replace(strip_accents(lower(split_part(city, '/', 1))), '[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+', ' ', 'g')) AS same
    FROM r WHERE city IS NOT NULL GROUP BY city, state
)
SELECT city, state,
       CASE WHEN same <> '' THEN coalesce((
           SELECT x.city FROM c x
           WHERE x.same = c.same AND x.state IS NOT DISTINCT FROM c.state AND x.city = lower(x.city) AND NOT contains(x.city, '/')
             AND x.city = trim(regexp_replace(x.city, '[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+', ' ', 'g'))
           ORDER BY x.records DESC, x.city LIMIT 1), same) END AS standard_city,
       records
FROM c
