SELECT
    locationtime, timezoneloc, month, * EXCLUDE (locationtime, timezoneloc, month, day, year_month)
FROM $observations
