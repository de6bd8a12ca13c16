WITH errors AS (
    SELECT zone, unnest(['scoring', 'training']) AS preparation,
        unnest([usual.forecast, consistent.forecast]) - value AS error
    FROM $zone_forecasts AS usual
    JOIN $zone_forecasts_like_training AS consistent USING (zone, ts)
    JOIN $zones USING (zone)
    JOIN $export_zone_generation USING (ts, mapcode)
    WHERE usual.forecast + consistent.forecast + value IS NOT NULL
)
SELECT zone, preparation, count(*) AS pairs, avg(abs(error)) AS mae, avg(error * error) AS mse
FROM errors
GROUP BY ALL
