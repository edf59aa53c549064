SELECT
    run_id, lat, lon, dt, http_status, sha256(body) AS body_sha256,
    CASE
        WHEN http_status IS NULL THEN 'no_answer' WHEN http_status = 200 THEN 'ok' ELSE 'http_error'
    END AS outcome
FROM $answers
