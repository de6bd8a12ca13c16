SELECT ts, count(value) AS station_count,
    avg(sin(radians(value))) AS mean_sin, avg(cos(radians(value))) AS mean_cos
FROM $interpolate_direction
GROUP BY ts
