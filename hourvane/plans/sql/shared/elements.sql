-- Every hourly element of every response, flattened.
SELECT
    * EXCLUDE (e),
    e AS element,
    CASE WHEN json_type(e, '$.dt') LIKE '%BIGINT' THEN (e ->> '$.dt')::BIGINT END AS dt,
    strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime,
    monthname(make_timestamp(dt * 1000000)) AS month,
    CASE WHEN json_type(e, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (e ->> '$.temp')::DOUBLE END AS temp,
    CASE WHEN json_type(e, '$.pressure') LIKE '%BIGINT'
        THEN (e ->> '$.pressure')::BIGINT END AS pressure,
    CASE WHEN json_type(e, '$.humidity') LIKE '%BIGINT'
        THEN (e ->> '$.humidity')::BIGINT END AS humidity,
    CASE WHEN json_type(e, '$.clouds') LIKE '%BIGINT'
        THEN (e ->> '$.clouds')::BIGINT END AS clouds,
    CASE WHEN json_type(e, '$.wind_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (e ->> '$.wind_speed')::DOUBLE END AS wind_speed,
    CASE WHEN json_type(e, '$.wind_deg') LIKE '%BIGINT'
        THEN (e ->> '$.wind_deg')::BIGINT END AS wind_deg,
    CASE WHEN json_type(e, '$.weather[*].id')[-1] LIKE '%BIGINT'
        THEN (e ->> '$.weather[*].id')[-1]::BIGINT END AS weather_id,
    CASE WHEN json_type(e, '$.weather[*].main')[-1] = 'VARCHAR'
        THEN (e ->> '$.weather[*].main')[-1] END AS weather_main,
    CASE WHEN json_type(e, '$.weather[*].description')[-1] = 'VARCHAR'
        THEN (e ->> '$.weather[*].description')[-1] END AS weather_description,
    CASE WHEN json_type(e, '$.weather[*].icon')[-1] = 'VARCHAR'
        THEN (e ->> '$.weather[*].icon')[-1] END AS weather_icon,
    CASE WHEN json_type(e, '$.rain.1h') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (e ->> '$.rain.1h')::DOUBLE END AS rain1h
FROM (
    SELECT
        * EXCLUDE (body, doc, hourly), unnest(hourly) AS e, unnest(range(len(hourly))) AS position
    FROM $bodies
)
