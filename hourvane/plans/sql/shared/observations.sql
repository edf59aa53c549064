-- Each distinct observation once.
SELECT DISTINCT * EXCLUDE (reading_id, load_id, job_id, arrived_at) FROM $readings
