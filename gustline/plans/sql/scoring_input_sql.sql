WITH listed AS (SELECT DISTINCT stationid FROM listed_stations WHERE stationid IS NOT NULL), air AS (FROM $forecast_air)
SELECT 'history' AS source, forecast_timestamp, time_of_prediction, stationid, if(ff > 3 AND ff < 32, vw, 0) AS vw
FROM listed JOIN air USING (stationid)
WHERE lead_hours = 1 AND forecast_timestamp > TIMESTAMP '2020-05-10'
UNION ALL
SELECT 'latest', forecast_timestamp, time_of_prediction, stationid, if(ff > 3 AND ff < 32, vw, 0)
FROM listed
LEFT JOIN (SELECT * FROM air WHERE time_of_prediction = (SELECT max(time_of_prediction) FROM air)) USING (stationid)
