WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY load_id, job_id ORDER BY reading_id) - 1 AS n
    FROM (SELECT DISTINCT * FROM hourly_readings)
),
batches AS (
    SELECT
        load_id, job_id || '_' || n // 25 AS token, (n // 25)::INT AS batch_index,
        count(*)::INT AS n_rows, min(reading_id) AS first_reading_id,
        list((timezoneloc, lat, lon, dt, temp) ORDER BY reading_id) AS content
    FROM numbered
    GROUP BY ALL
)
SELECT
    * EXCLUDE (content),
    CASE
        WHEN load_id = first(load_id) OVER same_token THEN 'applied'
        WHEN content IS NOT DISTINCT FROM first(content) OVER same_token THEN 'replayed'
        ELSE 'mismatch'
    END AS outcome
FROM batches
WINDOW same_token AS (PARTITION BY token ORDER BY load_id)
