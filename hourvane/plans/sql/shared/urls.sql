-- Each requested url with its bucket and key segments, which are null if it has another form.
SELECT
    request_id,
    url,
    CASE WHEN url LIKE 'store://%/%' THEN string_split(url, '/')[3] END AS bucket,
    CASE WHEN url LIKE 'store://%/%' THEN string_split(url, '/')[4:] END AS segments,
    array_to_string(segments, '/') AS path
FROM path_requests
