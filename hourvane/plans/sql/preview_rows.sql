SELECT
    load_id, (row_number() OVER (PARTITION BY load_id ORDER BY reading_id) - 1)::INT AS row_index,
    reading_id, timezoneloc, dt, temp
FROM (SELECT DISTINCT * FROM $readings)
QUALIFY row_index < 5
