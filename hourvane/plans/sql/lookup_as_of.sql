WITH times AS (
    SELECT locationtime, try_strptime(locationtime, '%Y-%m-%d %H:%M:%S') AS moment
    FROM (SELECT locationtime FROM key_lookups UNION SELECT locationtime FROM landed_hours)
    WHERE strftime(moment, '%Y-%m-%d %H:%M:%S') = locationtime
),
asked AS (SELECT * FROM key_lookups LEFT JOIN times USING (locationtime)),
known AS (SELECT * FROM landed_hours JOIN times USING (locationtime) WHERE isfinite(temp))
SELECT
    lookup_id, k.locationtime AS matched_time, temp,
    date_diff('second', k.moment, a.moment) AS age_seconds
FROM asked AS a
LEFT JOIN known AS k ON k.timezoneloc = a.timezoneloc AND k.moment <= a.moment
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY k.moment DESC) = 1
