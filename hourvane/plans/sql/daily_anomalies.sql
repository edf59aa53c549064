WITH days AS (
    SELECT lat, lon, day, avg(temp) AS day_mean FROM $site_temps GROUP BY ALL HAVING count(*) >= 20
)
SELECT
    *, avg(day_mean) OVER same_month AS normal, count(*) OVER same_month AS n_days,
    round(day_mean - normal, 9) AS anomaly
FROM days
WINDOW same_month AS (PARTITION BY lat, lon, month(day))
QUALIFY n_days >= 5
