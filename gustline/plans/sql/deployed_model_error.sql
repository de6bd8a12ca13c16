SELECT zone, ts::DATE AS utc_date, count(*) AS pairs,
    avg(abs(forecast - actual.value)) AS model_mae, avg(pow(forecast - actual.value, 2)) AS model_mse,
    avg(abs(published.value - actual.value)) AS day_ahead_mae,
    avg(pow(published.value - actual.value, 2)) AS day_ahead_mse
FROM $zone_forecasts
JOIN $zones USING (zone)
JOIN $export_zone_generation AS actual USING (ts, mapcode)
JOIN $export_zone_day_ahead AS published USING (ts, mapcode)
WHERE forecast + actual.value + published.value IS NOT NULL
GROUP BY ALL
