SELECT
    month, weather_main, count(*) AS n_rows, count(DISTINCT timezoneloc) AS n_zones,
    min(locationtime) AS first_time, avg(temp) AS avg_temp, max(temp) AS max_temp
FROM $observations
WHERE weather_main IS NOT NULL
GROUP BY ALL
