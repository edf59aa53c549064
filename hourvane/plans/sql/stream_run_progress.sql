SELECT
    r.run_id,
    count(DISTINCT response_id) AS n_timely,
    count(DISTINCT response_id) FILTER (http_status = 200) AS n_ok,
    max(response_id) AS last_response_id
FROM ingest_runs AS r
LEFT JOIN api_responses AS a
    ON a.run_id = r.run_id AND received_at BETWEEN started_at AND started_at + INTERVAL 1 HOUR
GROUP BY r.run_id
