SELECT locationtime, timezoneloc, response_id, lat, lon, temp FROM $added
