WITH pairs AS (
    SELECT
        timezoneloc,
        bool_or(s.reading_id IS NOT NULL) AS is_staged,
        bool_or(l.locationtime IS NOT NULL) AS is_landed,
        bool_or(s.temp IS NOT DISTINCT FROM CASE WHEN isfinite(l.temp) THEN l.temp END) AS agrees
    FROM $readings AS s
    FULL JOIN landed_hours AS l USING (locationtime, timezoneloc)
    WHERE timezoneloc IS NOT NULL
    GROUP BY locationtime, timezoneloc
)
SELECT
    timezoneloc,
    count(*) FILTER (NOT is_landed) AS n_missing,
    count(*) FILTER (NOT is_staged) AS n_unexpected,
    count(*) FILTER (is_staged AND is_landed AND agrees) AS n_equal,
    count(*) FILTER (is_staged AND is_landed AND NOT agrees) AS n_different
FROM pairs
GROUP BY ALL
