WITH hours AS (
    SELECT *, lead(hour) OVER (PARTITION BY lat, lon ORDER BY hour) AS next_hour
    FROM (SELECT DISTINCT lat, lon, floor(dt / 3600)::BIGINT AS hour FROM $site_temps)
)
SELECT
    lat, lon, (hour + 1) * 3600 AS gap_start, (next_hour - 1) * 3600 AS gap_end,
    next_hour - hour - 1 AS n_hours
FROM hours
WHERE n_hours > 0
