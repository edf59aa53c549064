WITH pairs AS (
    SELECT
        lat, lon, dt AS before_dt, temp AS before_temp,
        lead(dt) OVER series AS after_dt, lead(temp) OVER series AS after_temp
    FROM $site_temps
    WINDOW series AS (PARTITION BY lat, lon ORDER BY dt)
)
SELECT
    lat, lon, dt, before_dt, after_dt,
    before_temp + (after_temp - before_temp) * (dt - before_dt) / (after_dt - before_dt) AS temp
FROM (SELECT *, (floor(before_dt / 3600)::BIGINT + unnest(range(1, 7))) * 3600 AS dt FROM pairs)
WHERE after_dt - before_dt <= 21600 AND dt < after_dt
