WITH patterns AS (
    SELECT
        *,
        list_position(list_transform(segments, lambda s: contains(s, '*')), true) AS starred,
        coalesce(array_to_string(segments[:starred - 1], '/'), '') AS start,
        coalesce(list_filter(segments, lambda s: contains(s, '*-'))[-1][3:], '') AS fragment
    FROM $urls
)
SELECT
    request_id,
    CASE
        WHEN contains(url, '*') THEN coalesce('store://' || bucket || '/' || min(object_key), '')
        ELSE url
    END AS resolved_url
FROM patterns
LEFT JOIN store_objects
    ON bucket_name = bucket AND starts_with(object_key, start)
    AND contains(object_key, fragment) AND contains(object_key, segments[-1])
GROUP BY request_id, url, bucket
