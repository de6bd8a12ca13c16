SELECT ts, stationid, vw * sin(radians(dd)) AS vw_sin, vw * cos(radians(dd)) AS vw_cos
FROM (SELECT ts, left(series, -3) AS stationid, value AS vw FROM $interpolate_wind_power)
LEFT JOIN (SELECT ts, left(series, -3) AS stationid, value AS dd FROM $interpolate_direction)
    USING (ts, stationid)
