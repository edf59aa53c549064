WITH RECURSIVE walk AS (
    SELECT response_id, position, m.key AS name, m.value, m.type, [m.id] AS place
    FROM $elements, json_each(element) AS m
    WHERE json_type(element) = 'OBJECT' AND m.type IN ('OBJECT', 'ARRAY') AND m.key <> ''
    UNION ALL
    SELECT
        response_id, position, name || CASE WHEN walk.type = 'OBJECT' THEN m.key ELSE '' END || '_',
        m.value, m.type, list_append(place, m.id)
    FROM walk, json_each(walk.value) AS m
    WHERE walk.type IN ('OBJECT', 'ARRAY') AND m.key <> ''
),
leaves AS (
    SELECT response_id, name[:-2] AS leaf_name, value ->> '$' AS text, type
    FROM walk
    WHERE type NOT IN ('OBJECT', 'ARRAY')
    QUALIFY row_number() OVER (PARTITION BY response_id, position, name ORDER BY place DESC) = 1
)
SELECT
    response_id,
    leaf_name,
    count(*) AS n_values,
    sum(CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN text::DOUBLE END) AS number_sum,
    max(text) FILTER (type = 'VARCHAR') AS max_text
FROM leaves
WHERE type <> 'NULL'
GROUP BY ALL
