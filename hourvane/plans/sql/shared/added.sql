-- The first offer of each new key.
SELECT *
FROM $offers
QUALIFY row_number() OVER (PARTITION BY dt, timezoneloc ORDER BY response_id, position) = 1
