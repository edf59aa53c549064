WITH calls AS (
    SELECT
        *,
        bool_or(http_status IS NOT DISTINCT FROM 200)
            OVER (PARTITION BY run_id, req_lat, req_lon, req_dt) AS is_answered,
        count(*) OVER (PARTITION BY run_id ORDER BY latency_ms) * 20
            >= count(*) OVER (PARTITION BY run_id) * 19 AS covers_95
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses)
),
runs AS (
    SELECT run_id, row_number() OVER (PARTITION BY job_id ORDER BY started_at, run_id) AS attempt
    FROM ingest_runs
)
SELECT
    run_id,
    count(response_id) AS n_calls,
    count(DISTINCT (req_lat, req_lon, req_dt)) FILTER (response_id IS NOT NULL) AS n_requests,
    count(response_id) FILTER (http_status IS DISTINCT FROM 200) AS n_failed_calls,
    count(*) FILTER (http_status = 429) AS n_throttled,
    count(DISTINCT (req_lat, req_lon, req_dt)) FILTER (NOT is_answered) AS n_unanswered,
    min(latency_ms) FILTER (covers_95) AS p95_latency_ms,
    attempt > 1 AS is_rerun
FROM runs
LEFT JOIN calls USING (run_id)
GROUP BY run_id, attempt
