SELECT
    locationtime, avg(temp) OVER zone_hour AS avg, min(temp) OVER zone_hour AS min_tmp,
    timezoneloc AS max_location, timezoneloc AS min_loc
FROM $observations
WHERE timezoneloc IS NOT NULL
WINDOW zone_hour AS (PARTITION BY timezoneloc, dt)
