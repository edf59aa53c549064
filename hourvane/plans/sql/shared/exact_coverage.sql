-- The true distinct counts that the coverage sketches estimate.
SELECT
    coalesce(year_month, 'all') AS period, count(*) AS n_rows, count(DISTINCT timezoneloc) AS zones,
    count(DISTINCT (lat, lon)) AS sites, count(DISTINCT (lat, lon, dt)) AS site_hours
FROM $readings
WHERE isfinite(lat) AND isfinite(lon)
GROUP BY ROLLUP (year_month)
ORDER BY period
