WITH present AS (SELECT DISTINCT stationid, date_trunc('hour', forecast_timestamp) AS at_hour FROM $listed_history)
SELECT stationid, at_hour + INTERVAL 1 HOUR AS first_missing, next_hour - INTERVAL 1 HOUR AS last_missing,
    date_sub('hour', at_hour, next_hour) - 1 AS hours
FROM (SELECT *, lead(at_hour) OVER (PARTITION BY stationid ORDER BY at_hour) AS next_hour FROM present)
WHERE hours > 0
