WITH winds AS (
    SELECT
        lat, lon, wind_speed,
        round((wind_deg % 360 + 360) / 45)::INT % 8 AS eighth,
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][eighth + 1] AS direction,
        CASE WHEN wind_speed < 0.5 THEN 'calm' ELSE direction END AS sector
    FROM $site_readings
    WHERE isfinite(wind_speed) AND wind_speed >= 0
)
SELECT
    lat, lon, sector, count(*) AS n_readings, avg(wind_speed) AS avg_speed,
    max(wind_speed) AS max_speed, n_readings / sum(n_readings) OVER (PARTITION BY lat, lon) AS share
FROM winds
WHERE sector IS NOT NULL
GROUP BY lat, lon, sector
