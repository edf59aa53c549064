WITH added AS (SELECT locationtime, timezoneloc, temp FROM $added)
SELECT
    locationtime AS date, timezoneloc, temp AS max_temperature,
    locationtime[:7] IN (SELECT locationtime[:7] FROM added) AS rewritten
FROM (SELECT locationtime, timezoneloc, temp FROM landed_hours UNION ALL SELECT * FROM added)
WHERE isfinite(temp)
QUALIFY temp = max(temp) OVER (PARTITION BY timezoneloc, locationtime[:7])
