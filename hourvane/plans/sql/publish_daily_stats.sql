SELECT
    day, avg(temp) AS avg, min(temp) AS min_tmp,
    first(timezoneloc ORDER BY temp DESC, timezoneloc) AS max_location,
    first(timezoneloc ORDER BY temp, timezoneloc) AS min_loc
FROM $observations
WHERE timezoneloc IS NOT NULL AND temp IS NOT NULL
GROUP BY day
