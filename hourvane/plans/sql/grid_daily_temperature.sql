WITH grid AS (
    SELECT grid_lat, unnest(range(-360, 360)) / 2 AS grid_lon
    FROM (SELECT unnest(range(-180, 181)) / 2 AS grid_lat)
),
reach AS (
    SELECT
        *,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(grid_lat - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(grid_lat)) * (sin(radians(grid_lon - lon) / 2) ** 2)
        ))) AS km
    FROM $sites
    JOIN grid ON grid_lat BETWEEN lat - 1 AND lat + 1
)
SELECT
    grid_lat, grid_lon, day, count(*) AS n_sites,
    sum(value / (greatest(km, 1) ** 2)) / sum(1 / (greatest(km, 1) ** 2)) AS temp
FROM reach
JOIN (SELECT lat, lon, day, avg(temp) AS value FROM $site_temps GROUP BY ALL) USING (lat, lon)
WHERE km <= 50
GROUP BY ALL
