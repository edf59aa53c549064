-- Each response once, with its body's top-level members; a mistyped member is null.
SELECT
    *,
    CASE WHEN json_type(doc, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(doc, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.lon')::DOUBLE END AS lon,
    CASE WHEN json_type(doc, '$.timezone') = 'VARCHAR' THEN doc ->> '$.timezone' END AS timezoneloc,
    CASE WHEN json_type(doc, '$.timezone_offset') LIKE '%BIGINT'
        THEN (doc ->> '$.timezone_offset')::BIGINT END AS timezone_offset,
    json_extract(doc, '$.hourly[*]') AS hourly
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses)
