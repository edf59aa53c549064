-- The labelled objects of the catalogs.
SELECT
    catalog_id,
    cities.key AS city,
    labels.key AS label,
    CASE WHEN json_type(labels.value, '$.Latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (labels.value ->> '$.Latitude')::DOUBLE END AS lat,
    CASE WHEN json_type(labels.value, '$.Longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (labels.value ->> '$.Longitude')::DOUBLE END AS lon
FROM
    (SELECT catalog_id, CASE WHEN json_valid(body) THEN body END AS doc FROM location_catalogs),
    json_each(doc) AS cities,
    json_each(cities.value) AS labels
WHERE json_type(doc) = 'OBJECT' AND cities.type = 'OBJECT' AND labels.type = 'OBJECT'
