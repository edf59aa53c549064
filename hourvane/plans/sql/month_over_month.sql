WITH months AS (
    SELECT
        timezoneloc,
        strftime(day, '%Y/%m') AS month_label,
        strftime(date_trunc('month', day) - INTERVAL 1 DAY, '%Y/%m') AS last_month_label,
        count(*) AS n_readings, avg(temp) AS avg_temp, max(temp) AS max_temp
    FROM $zone_temps
    GROUP BY ALL
)
SELECT m.*, p.avg_temp AS last_avg_temp, p.max_temp AS last_max_temp
FROM months AS m
LEFT JOIN months AS p ON p.timezoneloc = m.timezoneloc AND p.month_label = m.last_month_label
