WITH scored AS (
    SELECT *, 'hot' AS side, -temp AS score FROM $zone_temps
    UNION ALL SELECT *, 'cold', temp FROM $zone_temps
),
best AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY day, side, timezoneloc ORDER BY score, dt) = 1
)
SELECT
    day, side,
    (row_number() OVER (PARTITION BY day, side ORDER BY score, timezoneloc))::INT AS rank,
    timezoneloc, temp, dt
FROM best
QUALIFY rank <= 10
