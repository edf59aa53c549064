WITH fetched AS (
    SELECT locationtime, timezoneloc, temp
    FROM $offers
    WHERE response_id IN (SELECT response_id FROM $answers)
    QUALIFY row_number() OVER (PARTITION BY dt, timezoneloc ORDER BY response_id, position) = 1
),
landed AS (
    SELECT *
    FROM (SELECT locationtime, timezoneloc, temp FROM landed_hours UNION ALL SELECT * FROM fetched)
    WHERE isfinite(temp)
)
SELECT
    'monthly_peaks' AS report, locationtime AS period, timezoneloc AS max_location,
    temp AS max_temperature
FROM landed
QUALIFY temp = max(temp) OVER (PARTITION BY timezoneloc, locationtime[:7])
UNION ALL BY NAME
SELECT
    'daily_stats' AS report, locationtime[:10] AS period, avg(temp) AS avg, min(temp) AS min_tmp,
    first(timezoneloc ORDER BY temp DESC, timezoneloc) AS max_location,
    first(timezoneloc ORDER BY temp, timezoneloc) AS min_loc
FROM landed
GROUP BY period
