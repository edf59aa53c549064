WITH firsts AS (
    SELECT lat, lon, temp, make_timestamp((dt + timezone_offset) * 1000000) AS clock
    FROM $elements
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND temp IS NOT NULL AND clock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat, lon, dt ORDER BY response_id, position) = 1
)
SELECT
    lat, lon, clock::DATE AS local_day, count(*) AS n_readings,
    avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp,
    strftime(first(clock ORDER BY temp DESC, clock), '%H:%M') AS warmest_at
FROM firsts
GROUP BY ALL
