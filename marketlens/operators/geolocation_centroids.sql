-- Per zip prefix: valid samples, distinct valid points and the interpolated
-- median latitude and longitude of the distinct points.
WITH valid AS (
    SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng
    FROM raw_geolocation
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
),
points AS (SELECT DISTINCT z, lat, lng FROM valid),
counts AS (SELECT z, count(*) AS samples FROM valid GROUP BY z),
med AS (
    SELECT z, count(*) AS distinct_points,
           quantile_cont(CAST(lat AS DOUBLE), 0.5) AS median_lat,
           quantile_cont(CAST(lng AS DOUBLE), 0.5) AS median_lng
    FROM points GROUP BY z
)
SELECT CAST(counts.z AS INTEGER) AS geolocation_zip_code_prefix, counts.samples, med.distinct_points,
       CAST(med.median_lat AS DOUBLE) AS median_lat, CAST(med.median_lng AS DOUBLE) AS median_lng
FROM counts JOIN med ON med.z = counts.z
