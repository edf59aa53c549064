SELECT
    catalog_id, city, year_month, count(DISTINCT (r.lat, r.lon)) AS n_sites,
    max(temp) AS max_temperature, first(locationtime ORDER BY temp DESC, dt) AS date
FROM $locations AS c
JOIN (SELECT DISTINCT lat, lon FROM hourly_readings) AS s
    ON abs(c.lat - s.lat) < 0.00006 AND abs(c.lon - s.lon) < 0.00006
JOIN $readings AS r ON r.lat = s.lat AND r.lon = s.lon
WHERE temp IS NOT NULL
GROUP BY ALL
