-- Each run's places times its days.
SELECT
    run_id, lat, lon, day_offset::INT AS day_offset,
    floor(epoch_us(started_at) / 1000000)::BIGINT - 86400 * day_offset AS dt
FROM ingest_runs
JOIN (SELECT DISTINCT catalog_id, lat, lon FROM $locations) USING (catalog_id)
JOIN range(5) AS days (day_offset) ON day_offset < coalesce(lookback_days, 5)
WHERE lat IS NOT NULL AND lon IS NOT NULL
