-- The readings with their UTC labels; a non-finite temperature is null.
SELECT
    * REPLACE (CASE WHEN isfinite(temp) THEN temp END AS temp),
    strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime,
    make_timestamp(dt * 1000000)::DATE AS day,
    locationtime[:7] AS year_month,
    monthname(day) AS month
FROM hourly_readings
