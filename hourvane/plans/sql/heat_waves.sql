WITH hot AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY lat, lon ORDER BY day))::INT AS wave
    FROM $site_temps
    WHERE temp >= 303.15
)
SELECT
    lat, lon, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS n_days,
    max(temp) AS peak_temp, first(dt ORDER BY temp DESC, dt) AS peak_dt
FROM hot
GROUP BY lat, lon, wave
HAVING n_days >= 3
