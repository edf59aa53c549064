-- The first finite temperature of each site and time.
SELECT lat, lon, dt, temp, locationtime, day, year_month
FROM $readings
WHERE isfinite(lat) AND isfinite(lon) AND temp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lat, lon, dt ORDER BY reading_id) = 1
