SELECT mapcode, areatypecode, resolutioncode, productiontype, datetime::DATE AS utc_date,
    count(*) AS pairs, avg(abs(error)) AS mae, avg(error * error) AS mse
FROM $day_ahead_errors
GROUP BY ALL
