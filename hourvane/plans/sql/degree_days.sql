WITH days AS (
    SELECT lat, lon, year_month, day, (max(temp) + min(temp)) / 2 AS midpoint
    FROM $site_temps
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT
    lat, lon, year_month, count(*) AS n_days,
    round(sum(greatest(291.15 - midpoint, 0)), 3) AS heating_degree_days,
    round(sum(greatest(midpoint - 291.15, 0)), 3) AS cooling_degree_days
FROM days
GROUP BY ALL
