WITH counted AS (
    SELECT *, count(weather_main) OVER (PARTITION BY lat, lon, day, weather_main) AS votes
    FROM $site_readings
)
SELECT
    lat, lon, day, count(*) AS n_readings,
    avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(humidity) AS avg_humidity,
    max(wind_speed) FILTER (isfinite(wind_speed)) AS max_wind,
    coalesce(sum(rain1h) FILTER (isfinite(rain1h)), 0) AS rain_mm,
    first(weather_main ORDER BY votes DESC, weather_main) AS main_condition
FROM counted
GROUP BY ALL
