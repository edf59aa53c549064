SELECT lat, lon, dt, reading_id, timezoneloc, temp, humidity, weather_main
FROM hourly_readings
WHERE isfinite(lat) AND isfinite(lon) AND isfinite(temp)
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY dt DESC, reading_id DESC) = 1
