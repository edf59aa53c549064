-- Each distinct temperature of a zone, site and time once.
SELECT DISTINCT timezoneloc, lat, lon, dt, temp, locationtime, day, year_month
FROM $readings
WHERE timezoneloc IS NOT NULL AND temp IS NOT NULL
