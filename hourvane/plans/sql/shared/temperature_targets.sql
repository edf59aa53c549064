-- The readings for which a temperature forecast is due, with the value six hours earlier.
SELECT a.lat, a.lon, a.dt, a.temp AS actual_temp, b.temp AS baseline_temp
FROM $site_temps AS a
JOIN $site_temps AS b ON b.lat = a.lat AND b.lon = a.lon AND b.dt = a.dt - 21600
