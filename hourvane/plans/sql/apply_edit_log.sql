-- Stored rows and puts set every field; an update sets the one that it names.
WITH entries AS (
    SELECT *, NULL::DOUBLE AS snow1h FROM landed_hours
    UNION ALL BY NAME SELECT * FROM $puts
    UNION ALL BY NAME SELECT * FROM $updates
),
log AS (
    SELECT *, row_number() OVER (ORDER BY issued_at NULLS FIRST, put_id NULLS LAST, update_id) AS n
    FROM entries
)
SELECT
    locationtime, timezoneloc,
    last(coalesce(new_value, temp) ORDER BY n)
        FILTER (coalesce(field_name = 'temp', true)) AS temp,
    last(coalesce(new_value, wind_speed) ORDER BY n)
        FILTER (coalesce(field_name = 'wind_speed', true)) AS wind_speed,
    last(coalesce(new_value, rain1h) ORDER BY n)
        FILTER (coalesce(field_name = 'rain1h', true)) AS rain1h,
    last(coalesce(new_value, snow1h) ORDER BY n)
        FILTER (coalesce(field_name = 'snow1h', true)) AS snow1h,
    last(weather_main ORDER BY n) FILTER (field_name IS NULL) AS weather_main,
    count(issued_at) AS n_edits
FROM log
GROUP BY locationtime, timezoneloc
