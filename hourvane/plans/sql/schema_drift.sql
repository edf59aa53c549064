WITH RECURSIVE walk AS (
    SELECT response_id, received_at::DATE AS day, m.key AS name, m.value, m.type
    FROM $elements, json_each(element) AS m
    WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT
        response_id, day, name || CASE WHEN walk.type = 'OBJECT' THEN '.' || m.key ELSE '[]' END,
        m.value, m.type
    FROM walk, json_each(walk.value) AS m
    WHERE walk.type IN ('OBJECT', 'ARRAY')
)
SELECT
    name AS path,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    count(*) AS n_values,
    count(DISTINCT response_id) AS n_responses,
    min(response_id) AS first_response_id,
    min(day) AS first_day,
    max(day) AS last_day
FROM walk
GROUP BY ALL
