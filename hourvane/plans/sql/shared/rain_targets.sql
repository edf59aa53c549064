-- The readings for which a rain forecast is due: those with another three hours earlier.
SELECT a.lat, a.lon, a.dt, coalesce(isfinite(a.rain1h) AND a.rain1h > 0, false) AS rained
FROM $site_readings AS a
JOIN $site_readings AS b ON b.lat = a.lat AND b.lon = a.lon AND b.dt = a.dt - 10800
