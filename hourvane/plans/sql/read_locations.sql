SELECT *, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS in_range FROM $locations
