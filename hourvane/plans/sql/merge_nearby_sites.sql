WITH RECURSIVE links AS (SELECT * FROM $site_distances WHERE distance_km <= 10),
reachable AS (
    SELECT lat, lon, lat AS to_lat, lon AS to_lon FROM $sites
    UNION
    SELECT r.lat, r.lon, neighbor_lat, neighbor_lon
    FROM reachable AS r
    JOIN links AS l ON l.lat = to_lat AND l.lon = to_lon
)
SELECT
    lat, lon, min(to_lat) AS place_lat, first(to_lon ORDER BY to_lat, to_lon) AS place_lon,
    count(*) AS n_sites
FROM reachable
GROUP BY ALL
