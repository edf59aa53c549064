-- The points by which sites are grouped into climate classes.
SELECT lat, lon, avg(temp) AS mean_temp, stddev_pop(temp) AS std_temp FROM $site_temps GROUP BY ALL
