SELECT
    locationtime, timezoneloc, count(*) AS n_observations,
    max(temp) AS max_temp, min(temp) AS min_temp, avg(temp) AS avg_temp
FROM $observations
WHERE timezoneloc IS NOT NULL
GROUP BY ALL
