-- The first temperatures that are out of range, a spike or stuck.
WITH linked AS (
    SELECT
        *,
        CASE WHEN dt - lag(dt) OVER series <= 3600 THEN lag(temp) OVER series END AS earlier,
        CASE WHEN lead(dt) OVER series - dt <= 3600 THEN lead(temp) OVER series END AS later
    FROM $site_temps
    WINDOW series AS (PARTITION BY lat, lon ORDER BY dt)
),
chains AS (
    SELECT
        *,
        sum((temp IS DISTINCT FROM earlier)::INT) OVER (PARTITION BY lat, lon ORDER BY dt) AS chain
    FROM linked
)
SELECT
    lat, lon, dt, temp,
    temp < 180 OR temp > 335 AS out_of_range,
    coalesce(
        round(temp - earlier, 3) > 10 AND round(temp - later, 3) > 10
        OR round(earlier - temp, 3) > 10 AND round(later - temp, 3) > 10,
        false
    ) AS spike,
    count(*) OVER (PARTITION BY lat, lon, chain) >= 6 AS stuck
FROM chains
QUALIFY out_of_range OR spike OR stuck
