SELECT lookup_id, l.timezoneloc IS NOT NULL AS found, lat, lon, temp, humidity, weather_main
FROM key_lookups
LEFT JOIN landed_hours AS l USING (locationtime, timezoneloc)
