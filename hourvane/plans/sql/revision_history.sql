WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT lat, lon, dt, temp, reading_id, load_id FROM hourly_readings)
    WHERE isfinite(lat) AND isfinite(lon) AND isfinite(temp)
    QUALIFY temp IS DISTINCT FROM lag(temp) OVER (PARTITION BY lat, lon, dt ORDER BY reading_id)
)
SELECT
    lat, lon, dt, (row_number() OVER arrival)::INT AS version, temp, reading_id AS from_reading_id,
    load_id, lead(reading_id) OVER arrival AS to_reading_id
FROM changes
WINDOW arrival AS (PARTITION BY lat, lon, dt ORDER BY reading_id)
QUALIFY count(*) OVER (PARTITION BY lat, lon, dt) >= 2
