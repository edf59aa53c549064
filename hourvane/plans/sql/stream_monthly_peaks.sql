SELECT
    timezoneloc, year_month, temp AS max_temperature, count(DISTINCT dt) AS n_times,
    min(locationtime) AS date
FROM $zone_temps
GROUP BY timezoneloc, year_month, temp
QUALIFY temp = max(temp) OVER (PARTITION BY timezoneloc, year_month)
