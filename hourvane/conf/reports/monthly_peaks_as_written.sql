-- Every observation that equals one of its zone's monthly maxima, once per such month.
-- Months are known by name alone, so years merge, and a row may match another month's maximum.
-- The published monthly peaks have neither quirk; this report is for consumers that rely on them.
WITH measured AS (
    SELECT * FROM df WHERE timezoneloc IS NOT NULL AND temp IS NOT NULL
),
maxima AS (
    SELECT timezoneloc, max(temp) AS temp
    FROM measured
    GROUP BY timezoneloc, month
)
SELECT locationtime AS date, timezoneloc, temp AS max_temperature
FROM measured
JOIN maxima USING (timezoneloc, temp)
