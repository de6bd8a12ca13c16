SELECT forecast_timestamp AS forecasttime, time_of_prediction, stationid, speed AS ff
FROM (SELECT *, try_cast(ff::VARCHAR AS DECIMAL(4, 2)) AS speed FROM forecasts) AS offered
WHERE forecast_timestamp IS NOT NULL AND time_of_prediction IS NOT NULL AND length(stationid) <= 5
    AND (offered.ff IS NULL OR speed IS NOT NULL)
