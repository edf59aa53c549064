-- Each coefficient is the slope on the part of its term that the other term does not explain.
WITH terms AS (
    SELECT *, cos(dt % 86400 * pi() / 43200) AS c, sin(dt % 86400 * pi() / 43200) AS s
    FROM $site_temps
    QUALIFY count(DISTINCT locationtime[12:13]) OVER (PARTITION BY lat, lon, year_month) = 24
),
parts AS (
    SELECT *, c - regr_slope(c, s) OVER g * s AS own_c, s - regr_slope(s, c) OVER g * c AS own_s
    FROM terms
    WINDOW g AS (PARTITION BY lat, lon, year_month)
),
fitted AS (
    SELECT *, regr_slope(temp, own_c) OVER g AS a, regr_slope(temp, own_s) OVER g AS b
    FROM parts
    WINDOW g AS (PARTITION BY lat, lon, year_month)
)
SELECT
    lat, lon, year_month, count(*) AS n_readings, round(avg(temp - a * c - b * s), 9) AS level,
    round(max(a), 9) AS cos_coef, round(max(b), 9) AS sin_coef,
    round(stddev_pop(temp - a * c - b * s), 9) AS rmse
FROM fitted
GROUP BY ALL
