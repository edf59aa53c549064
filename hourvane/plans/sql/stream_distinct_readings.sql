SELECT DISTINCT
    timezoneloc,
    CASE WHEN isfinite(lat) THEN lat END AS lat,
    CASE WHEN isfinite(lon) THEN lon END AS lon,
    dt,
    temp
FROM $readings
WHERE epoch_us(arrived_at) <= (dt + 432000) * 1000000
