SELECT *
FROM forecasts
WHERE time_of_prediction = (SELECT max(time_of_prediction) FROM forecasts)
    OR coalesce(date_sub('hour', time_of_prediction, forecast_timestamp), 1) = 1
