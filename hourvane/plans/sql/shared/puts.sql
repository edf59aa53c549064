-- Each put with a key once, with zeros and empty strings made null.
SELECT DISTINCT
    put_id, issued_at, locationtime, timezoneloc, nullif(month, '') AS month,
    nullif(lat, 0) AS lat, nullif(lon, 0) AS lon, nullif(dt, 0) AS dt, nullif(temp, 0) AS temp,
    nullif(pressure, 0) AS pressure, nullif(humidity, 0) AS humidity, nullif(clouds, 0) AS clouds,
    nullif(wind_speed, 0) AS wind_speed, nullif(wind_deg, 0) AS wind_deg,
    nullif(weather_id, 0) AS weather_id, nullif(weather_main, '') AS weather_main,
    nullif(weather_description, '') AS weather_description,
    nullif(weather_icon, '') AS weather_icon, nullif(rain1h, 0) AS rain1h
FROM item_puts
WHERE locationtime <> '' AND timezoneloc <> ''
