SELECT
    day, count(*) AS n_readings, avg(temp) AS avg, min(temp) AS min_tmp,
    first(timezoneloc ORDER BY temp DESC, timezoneloc) AS max_location,
    first(timezoneloc ORDER BY temp, timezoneloc) AS min_loc
FROM $zone_temps
GROUP BY day
