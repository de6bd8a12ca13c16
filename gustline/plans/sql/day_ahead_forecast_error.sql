SELECT mapcode, areatypecode, resolutioncode, productiontype,
    count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae, avg(error * error) AS mse
FROM $day_ahead_errors
GROUP BY ALL
