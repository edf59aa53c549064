SELECT DISTINCT
    reading_id,
    TRY_CAST(lat::VARCHAR AS DECIMAL(38, 10)) AS lat,
    TRY_CAST(lon::VARCHAR AS DECIMAL(38, 10)) AS lon,
    TRY_CAST(temp::VARCHAR AS DECIMAL(38, 10)) AS temp,
    TRY_CAST(wind_speed::VARCHAR AS DECIMAL(38, 10)) AS wind_speed,
    TRY_CAST(rain1h::VARCHAR AS DECIMAL(38, 10)) AS rain1h,
    len(list_filter(
        [r.lat, r.lon, r.temp, r.wind_speed, r.rain1h], lambda v: NOT abs(v) < 1e28
    ))::INT AS n_nulled
FROM hourly_readings AS r
