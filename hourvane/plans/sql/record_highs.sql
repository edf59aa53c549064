WITH highs AS (SELECT timezoneloc, day, max(temp) AS record_temp FROM $zone_temps GROUP BY ALL)
SELECT *, lag(record_temp) OVER by_day AS previous_record, lag(day) OVER by_day AS previous_day
FROM highs AS h
WHERE NOT EXISTS (
    SELECT 1 FROM highs AS e
    WHERE e.timezoneloc = h.timezoneloc AND e.day < h.day AND e.record_temp >= h.record_temp
)
WINDOW by_day AS (PARTITION BY timezoneloc ORDER BY day)
