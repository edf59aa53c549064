SELECT locationtime, timezoneloc, lat, lon, temp, response_id FROM $added
UNION ALL
SELECT locationtime, timezoneloc, lat, lon, temp, NULL FROM landed_hours
