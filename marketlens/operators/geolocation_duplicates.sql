-- Total, distinct and surplus geolocation rows.
WITH t AS (SELECT count(*) AS n FROM raw_geolocation),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM raw_geolocation))
SELECT 'total_rows' AS metric, t.n AS value FROM t
UNION ALL SELECT 'distinct_rows', d.n FROM d
UNION ALL SELECT 'surplus_rows', t.n - d.n FROM t, d
