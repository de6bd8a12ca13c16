SELECT stationid, date_trunc('hour', forecast_timestamp) - INTERVAL 1 HOUR AS ts,
    count(*) AS row_count, avg(power) AS vw
FROM $listed_history
GROUP BY 1, 2
