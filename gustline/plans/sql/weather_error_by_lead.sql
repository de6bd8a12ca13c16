WITH usable AS (SELECT * FROM $forecast_air WHERE ff < 100), truth AS (
    SELECT stationid, forecast_timestamp, avg(ff) AS true_ff FROM usable WHERE lead_hours = 1 GROUP BY ALL
)
SELECT lead_hours, count(*) AS pairs, avg(abs(ff - true_ff)) AS mae, avg(pow(ff - true_ff, 2)) AS mse
FROM usable JOIN truth USING (stationid, forecast_timestamp)
WHERE lead_hours >= 2
GROUP BY lead_hours
