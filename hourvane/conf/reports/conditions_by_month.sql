-- An example of a report of your own: how common and how warm each kind of weather is per month.
SELECT
    month,  -- the English name, so all years count together
    weather_main,
    count(*) AS n_rows,
    count(DISTINCT timezoneloc) AS n_zones,
    min(locationtime) AS first_time,
    avg(temp) AS avg_temp,
    max(temp) AS max_temp
FROM df
WHERE weather_main IS NOT NULL
GROUP BY month, weather_main
