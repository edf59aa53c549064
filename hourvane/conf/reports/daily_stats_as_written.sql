-- One row per observation, with the mean and the lowest temperature of its zone and hour.
-- Nothing is per day and no zones are compared: both locations are the row's own zone.
-- The published daily statistics do compare zones; this report is for consumers of the old shape.
WITH zone_hours AS (
    SELECT locationtime, timezoneloc, count(*) AS n_rows, avg(temp) AS avg, min(temp) AS min_tmp
    FROM df
    WHERE timezoneloc IS NOT NULL
    GROUP BY locationtime, timezoneloc
),
-- The rows of one zone and hour come out equal, so they are repeated instead of joined back.
-- A crowded hour is repeated in slices, which are spread over the cluster.
-- The first slices of a zone's day stay together, so that they compress well.
slices AS (
    SELECT /*+ REBALANCE(timezoneloc, utc_day, first_row) */
        *,
        left(locationtime, 10) AS utc_day,
        explode(sequence(0L, n_rows - 1, 10000L)) AS first_row
    FROM zone_hours
)
SELECT locationtime, avg, min_tmp, timezoneloc AS max_location, timezoneloc AS min_loc
FROM slices
LATERAL VIEW explode(sequence(1L, least(n_rows - first_row, 10000L))) AS repetition
