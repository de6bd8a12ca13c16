SELECT ts,
    max(forecast) FILTER (zone = '50HzT') AS de_50hzt_fc, max(forecast) FILTER (zone = 'TBW') AS de_tbw_fc,
    max(forecast) FILTER (zone = 'AMP') AS de_amp_fc, max(forecast) FILTER (zone = 'TEN') AS de_ten_fc,
    TIMESTAMP '2020-06-04 12:30:00' AS time_of_forecast
FROM $zone_forecasts
GROUP BY ts
