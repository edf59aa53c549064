-- The first reading of each site and time.
SELECT *
FROM $readings
WHERE isfinite(lat) AND isfinite(lon)
QUALIFY row_number() OVER (PARTITION BY lat, lon, dt ORDER BY reading_id) = 1
