SELECT
    * EXCLUDE (put_id, issued_at, existed),
    CASE WHEN put_id IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'inserted' END AS outcome
FROM $after_puts
