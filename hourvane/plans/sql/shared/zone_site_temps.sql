-- The first finite temperature of each zone, site and time, to which site offsets are fitted.
SELECT timezoneloc, lat + 0 AS lat, lon + 0 AS lon, dt, temp
FROM $readings
WHERE timezoneloc IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND temp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timezoneloc, lat, lon, dt ORDER BY reading_id) = 1
