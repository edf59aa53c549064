SELECT DISTINCT locationtime AS date, timezoneloc, temp AS max_temperature
FROM $zone_temps
QUALIFY temp = max(temp) OVER (PARTITION BY timezoneloc, year_month)
