SELECT
    m.bucket_name,
    m.object_key[:-10] AS folder,
    count(f.object_key) AS n_files,
    coalesce(sum(f.size_bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (f.modified_at > m.modified_at) AS n_newer
FROM store_objects AS m
LEFT JOIN store_objects AS f
    ON f.bucket_name = m.bucket_name AND starts_with(f.object_key, m.object_key[:-9])
    AND string_split(f.object_key, '/')[-1][:1] NOT IN ('', '_', '.')
WHERE ends_with(m.object_key, '/_SUCCESS')
GROUP BY ALL
