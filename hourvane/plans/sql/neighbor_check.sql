WITH neighbors AS (SELECT * FROM $site_distances WHERE distance_km <= 25),
temps AS (SELECT * FROM $site_temps),
deviations AS (
    SELECT n.lat, n.lon, round(abs(own.temp - median(other.temp)), 3) AS deviation
    FROM neighbors AS n
    JOIN temps AS own ON own.lat = n.lat AND own.lon = n.lon
    JOIN temps AS other
        ON other.lat = neighbor_lat AND other.lon = neighbor_lon AND other.dt = own.dt
    GROUP BY n.lat, n.lon, own.dt, own.temp
)
SELECT
    lat, lon,
    (SELECT count(*) FROM neighbors AS n WHERE n.lat = s.lat AND n.lon = s.lon) AS n_neighbors,
    count(deviation) AS n_checked,
    count(*) FILTER (deviation > 8) AS n_outliers,
    max(deviation) AS max_deviation
FROM $sites AS s
LEFT JOIN deviations USING (lat, lon)
GROUP BY lat, lon
