WITH offers AS (
    SELECT DISTINCT timezoneloc, dt, lat, lon
    FROM hourly_readings
    WHERE timezoneloc IS NOT NULL AND isfinite(lat) AND isfinite(lon)
)
SELECT
    timezoneloc,
    count(DISTINCT (lat, lon)) AS n_sites,
    count(DISTINCT dt) AS n_keys,
    count(DISTINCT dt) FILTER (rivals > 1) AS n_colliding_keys,
    max(rivals) AS max_sites_per_key,
    count(*) - n_keys AS n_lost
FROM (SELECT *, count(*) OVER (PARTITION BY timezoneloc, dt) AS rivals FROM offers)
GROUP BY timezoneloc
