WITH added AS (SELECT * FROM $added),
numbers AS (
    SELECT timezoneloc, m.key AS column_name, TRY_CAST(m.value ->> '$' AS DOUBLE) AS number
    FROM added, json_each(element) AS m
    WHERE m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND regexp_full_match(m.key, '[a-z0-9_]+')
        AND m.key NOT IN (SELECT column_name FROM (DESCRIBE landed_hours))
),
zones AS (
    SELECT timezoneloc, count(*) AS n_rows
    FROM (SELECT timezoneloc FROM added UNION ALL SELECT timezoneloc FROM landed_hours)
    GROUP BY ALL
),
cells AS (
    SELECT *, unnest((SELECT list(DISTINCT column_name) FROM numbers)) AS column_name FROM zones
)
SELECT timezoneloc, column_name, n_rows, count(number) AS n_values, max(number) AS max_value
FROM cells
LEFT JOIN numbers USING (timezoneloc, column_name)
GROUP BY ALL
