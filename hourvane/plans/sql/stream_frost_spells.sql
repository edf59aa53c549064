WITH frost AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY lat, lon ORDER BY dt) > 7200 AS after_pause
    FROM $readings
    WHERE isfinite(lat) AND isfinite(lon) AND temp < 273.15
),
spells AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY lat, lon ORDER BY dt) AS spell
    FROM frost
)
SELECT
    lat, lon, min(dt) AS start_dt, max(dt) AS end_dt, count(DISTINCT dt) AS n_times,
    min(temp) AS min_temp
FROM spells
GROUP BY lat, lon, spell
