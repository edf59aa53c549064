-- Each request with the last response recorded for it, if any.
SELECT q.*, r.response_id, r.http_status, r.body
FROM $requests AS q
LEFT JOIN api_responses AS r
    ON r.run_id = q.run_id AND r.req_lat = q.lat AND r.req_lon = q.lon AND r.req_dt = q.dt
QUALIFY row_number() OVER (PARTITION BY q.run_id, lat, lon, dt ORDER BY response_id DESC) = 1
