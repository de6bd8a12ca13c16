SELECT *, forecast_timestamp - INTERVAL 1 HOUR AS ts, coalesce(if(ff > 3 AND ff < 32, vw, 0), 0) AS power
FROM $forecast_air
WHERE lead_hours = 1 AND stationid IN (SELECT stationid FROM listed_stations)
