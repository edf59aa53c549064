-- A stored row is the earliest entry of its key, and sets every field.
WITH entries AS (
    SELECT *, NULL::DOUBLE AS snow1h FROM landed_hours UNION ALL BY NAME SELECT * FROM $updates
),
log AS (SELECT *, row_number() OVER (ORDER BY issued_at NULLS FIRST, update_id) AS n FROM entries)
SELECT
    locationtime, timezoneloc, max(lat) AS lat, max(lon) AS lon,
    last(coalesce(new_value, temp) ORDER BY n)
        FILTER (coalesce(field_name = 'temp', true)) AS temp,
    last(coalesce(new_value, wind_speed) ORDER BY n)
        FILTER (coalesce(field_name = 'wind_speed', true)) AS wind_speed,
    last(coalesce(new_value, rain1h) ORDER BY n)
        FILTER (coalesce(field_name = 'rain1h', true)) AS rain1h,
    last(coalesce(new_value, snow1h) ORDER BY n)
        FILTER (coalesce(field_name = 'snow1h', true)) AS snow1h,
    count(DISTINCT field_name)::INT AS n_fields_set,
    count(update_id) = count(*) AS created
FROM log
GROUP BY locationtime, timezoneloc
