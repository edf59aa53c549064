SELECT
    timezoneloc, count(*) AS n_rows, min(locationtime) AS first_time,
    max(locationtime) AS last_time, 'locationtime' AS hash_key, 'timezoneloc' AS range_key
FROM landed_hours
GROUP BY timezoneloc
