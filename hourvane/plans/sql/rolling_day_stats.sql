SELECT
    a.lat, a.lon, a.dt,
    count(*) OVER last_day AS n_readings, avg(a.temp) OVER last_day AS avg_temp,
    min(a.temp) OVER last_day AS min_temp, max(a.temp) OVER last_day AS max_temp,
    b.temp AS temp_day_before
FROM $site_temps AS a
LEFT JOIN $site_temps AS b ON b.lat = a.lat AND b.lon = a.lon AND b.dt = a.dt - 86400
WINDOW last_day AS (PARTITION BY a.lat, a.lon ORDER BY a.dt RANGE 86399 PRECEDING)
