WITH wanted AS (
    SELECT req_lat, req_lon, (SELECT max(req_dt) // 86400 * 24 FROM api_responses) - back AS hour
    FROM (SELECT DISTINCT req_lat, req_lon, unnest(range(1, 97)) AS back FROM api_responses)
),
present AS (SELECT req_lat, req_lon, dt // 3600 AS hour FROM $elements WHERE temp IS NOT NULL)
SELECT
    req_lat, req_lon, make_timestamp(hour * 3600000000)::DATE AS day,
    count(*)::INT AS n_missing, min(hour % 24)::INT AS first_missing_hour
FROM wanted ANTI JOIN present USING (req_lat, req_lon, hour)
GROUP BY ALL
