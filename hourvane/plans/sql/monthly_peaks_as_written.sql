WITH maxima AS (
    SELECT timezoneloc, max(temp) AS temp FROM $observations GROUP BY timezoneloc, month
)
SELECT locationtime AS date, timezoneloc, temp AS max_temperature
FROM $observations
JOIN maxima USING (timezoneloc, temp)
