WITH neighbours AS (
    SELECT
        lat, lon, dt,
        CASE WHEN dt - lag(dt) OVER series <= 3600 THEN lag(temp) OVER series END AS earlier,
        CASE WHEN lead(dt) OVER series - dt <= 3600 THEN lead(temp) OVER series END AS later
    FROM $site_temps
    WINDOW series AS (PARTITION BY lat, lon ORDER BY dt)
),
stuck AS (SELECT * FROM $suspects WHERE stuck)
SELECT DISTINCT locationtime AS date, timezoneloc, temp AS max_temperature
FROM $zone_temps
LEFT JOIN neighbours USING (lat, lon, dt)
ANTI JOIN stuck USING (lat, lon, dt, temp)
WHERE temp BETWEEN 180 AND 335
    AND (round(temp - earlier, 3) > 10 AND round(temp - later, 3) > 10) IS NOT TRUE
    AND (round(earlier - temp, 3) > 10 AND round(later - temp, 3) > 10) IS NOT TRUE
QUALIFY temp = max(temp) OVER (PARTITION BY timezoneloc, year_month)
