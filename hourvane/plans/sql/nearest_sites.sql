SELECT
    lat, lon,
    (row_number() OVER (
        PARTITION BY lat, lon ORDER BY round(distance_km, 6), neighbor_lat, neighbor_lon
    ))::INT AS rank,
    neighbor_lat, neighbor_lon, distance_km
FROM $site_distances
QUALIFY rank <= 3
