SELECT
    a.lat, a.lon, a.year_month, count(*) AS n_pairs, avg(a.temp) AS avg_temp,
    avg(b.temp) AS last_year_avg_temp, count(*) FILTER (a.temp > b.temp) AS n_warmer
FROM $site_temps AS a
JOIN $site_temps AS b
    ON b.lat = a.lat AND b.lon = a.lon
    AND year(b.day) = year(a.day) - 1 AND b.locationtime[5:] = a.locationtime[5:]
GROUP BY ALL
