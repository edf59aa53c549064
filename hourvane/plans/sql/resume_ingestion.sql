WITH added AS (
    SELECT received_at::DATE AS received_day, timezoneloc, temp
    FROM $offers
    QUALIFY row_number() OVER (
        PARTITION BY dt, timezoneloc ORDER BY received_day, response_id, position
    ) = 1
)
SELECT received_day, timezoneloc, count(*) AS n_added, max(temp) AS max_temp
FROM added
GROUP BY ALL
