-- Coordinates outside the valid range.
SELECT 'latitude_out_of_range' AS check_name, count(*) FILTER (WHERE geolocation_lat < -90 OR geolocation_lat > 90) AS invalid_rows FROM raw_geolocation
UNION ALL SELECT 'longitude_out_of_range', count(*) FILTER (WHERE geolocation_lng < -180 OR geolocation_lng > 180) FROM raw_geolocation
