-- Each accepted update once.
SELECT DISTINCT *
FROM field_updates
WHERE locationtime <> '' AND timezoneloc <> ''
    AND field_name IN ('temp', 'wind_speed', 'rain1h', 'snow1h')
