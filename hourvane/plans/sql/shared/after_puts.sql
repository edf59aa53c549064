-- The landing table after all puts, with the put that each row comes from.
SELECT *, bool_or(put_id IS NULL) OVER (PARTITION BY locationtime, timezoneloc) AS existed
FROM (SELECT * FROM landed_hours UNION ALL BY NAME SELECT * FROM $puts)
QUALIFY row_number() OVER (
    PARTITION BY locationtime, timezoneloc ORDER BY issued_at DESC NULLS LAST, put_id DESC
) = 1
