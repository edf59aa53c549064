WITH frame AS (SELECT * FROM $normalized WHERE timezoneloc IS NOT NULL)
SELECT 'peaks' AS report, locationtime, timezoneloc, temp AS max_temperature
FROM frame
JOIN (SELECT timezoneloc, max(temp) AS temp FROM frame GROUP BY timezoneloc, month)
    USING (timezoneloc, temp)
UNION ALL BY NAME
SELECT
    'stats' AS report, locationtime, timezoneloc,
    avg(temp) OVER zone_hour AS avg, min(temp) OVER zone_hour AS min_tmp
FROM frame
WINDOW zone_hour AS (PARTITION BY timezoneloc, dt)
