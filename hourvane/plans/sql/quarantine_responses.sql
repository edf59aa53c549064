WITH verdicts AS (
    SELECT
        response_id,
        CASE
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(doc, '$.hourly') IS DISTINCT FROM 'ARRAY' THEN 'no_hourly'
            WHEN len(hourly) = 0 THEN 'empty_hourly'
            WHEN coalesce(timezoneloc, '') = '' THEN 'no_zone'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            ELSE 'ok'
        END AS verdict
    FROM $bodies
)
SELECT
    response_id,
    verdict,
    count(position)::INT AS n_elements,
    (count(position) - count(dt))::INT AS n_without_dt,
    (count(position) - count(temp))::INT AS n_without_temp,
    (count(dt) - count(DISTINCT dt))::INT AS n_repeated_dt
FROM verdicts
LEFT JOIN $elements USING (response_id)
GROUP BY ALL
