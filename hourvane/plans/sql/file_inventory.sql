SELECT
    request_id,
    count(*) FILTER (object_key = path) > 0 AS file_exists,
    max(o.size_bytes) FILTER (object_key = path) AS size_bytes,
    count(*) FILTER (object_key = path || '/_SUCCESS') > 0 AS dataset_exists,
    count(object_key) AS n_objects,
    coalesce(sum(o.size_bytes), 0)::BIGINT AS total_bytes
FROM $urls
LEFT JOIN store_objects AS o ON bucket_name = bucket AND starts_with(object_key, path)
GROUP BY request_id
