-- The distance from every site to every other, by brute force.
SELECT
    a.lat, a.lon, b.lat AS neighbor_lat, b.lon AS neighbor_lon,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * (sin(radians(b.lon - a.lon) / 2) ** 2)
    ))) AS distance_km
FROM $sites AS a
JOIN $sites AS b ON a.lat <> b.lat OR a.lon <> b.lon
