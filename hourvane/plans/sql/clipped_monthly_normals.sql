WITH RECURSIVE passes AS (
    SELECT lat, lon, year_month, count(*) AS n_readings, 0 AS n_rounds, list(temp) AS temps
    FROM $site_temps
    GROUP BY lat, lon, year_month
    UNION ALL
    SELECT lat, lon, year_month, n_readings, n_rounds + 1, kept
    FROM (
        SELECT *, list_filter(temps, lambda t: abs(t - centre) <= 3 * spread + 0.000001) AS kept
        FROM (SELECT *, list_avg(temps) AS centre, list_stddev_pop(temps) AS spread FROM passes)
    )
    WHERE len(kept) < len(temps)
)
SELECT
    lat, lon, year_month, n_readings, len(temps) AS n_kept, n_rounds,
    list_avg(temps) AS mean_temp, list_min(temps) AS min_temp, list_max(temps) AS max_temp
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY lat, lon, year_month)
