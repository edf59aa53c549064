SELECT
    strftime(received_at, '%Y/%m/%d') AS day_label,
    run_id,
    strftime(date_trunc('month', received_at) - INTERVAL 1 DAY, '%Y/%m') AS last_month_label,
    count(*) AS n_responses,
    count(body) AS n_bodies,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
