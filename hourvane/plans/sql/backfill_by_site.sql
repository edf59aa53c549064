SELECT
    locationtime, timezoneloc, lat, lon, min(reading_id) AS reading_id,
    first(temp ORDER BY reading_id) AS temp, count(DISTINCT reading_id) AS n_offers
FROM $readings
WHERE timezoneloc <> '' AND isfinite(lat) AND isfinite(lon)
GROUP BY ALL
