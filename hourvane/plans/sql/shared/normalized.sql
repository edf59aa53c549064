-- The distinct observations in the responses.
SELECT DISTINCT
    locationtime, timezoneloc, month, lat, lon, dt, temp, pressure, humidity, clouds, wind_speed,
    wind_deg, weather_id, weather_main, weather_description, weather_icon, rain1h
FROM $elements
WHERE dt IS NOT NULL
