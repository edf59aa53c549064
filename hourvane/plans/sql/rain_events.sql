WITH wet AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY lat, lon ORDER BY dt) > 10800 AS after_pause
    FROM $site_readings
    WHERE isfinite(rain1h) AND rain1h > 0
),
events AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY lat, lon ORDER BY dt) AS event
    FROM wet
)
SELECT
    lat, lon, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n_wet,
    sum(rain1h) AS total_mm, max(rain1h) AS peak_mm
FROM events
GROUP BY lat, lon, event
