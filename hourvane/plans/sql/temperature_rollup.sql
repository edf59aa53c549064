WITH temps AS (SELECT * FROM $zone_temps),
levels AS (
    SELECT 'month' AS level, timezoneloc, year_month AS period, day, temp FROM temps
    UNION ALL SELECT 'year', timezoneloc, year_month[:4], day, temp FROM temps
    UNION ALL SELECT 'zone', timezoneloc, 'all', day, temp FROM temps
    UNION ALL SELECT 'total', 'all', 'all', day, temp FROM temps
)
SELECT
    level, timezoneloc, period, count(*) AS n_readings, count(DISTINCT day) AS n_days,
    avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp
FROM levels
GROUP BY ALL
