SELECT stationid, forecast_timestamp, time_of_prediction, ff, dd
FROM forecasts
WHERE stationid IS NOT NULL AND forecast_timestamp IS NOT NULL AND time_of_prediction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stationid, forecast_timestamp
    ORDER BY time_of_prediction DESC, ff DESC NULLS LAST, dd DESC NULLS LAST
) = 1
