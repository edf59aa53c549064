-- The distinct positions on the globe.
SELECT DISTINCT lat, lon FROM hourly_readings WHERE abs(lat) <= 90 AND abs(lon) <= 180
