WITH cells AS (FROM $export_wind_direction), grid AS (
    SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM cells
    WHERE ts = date_trunc('hour', ts)
)
SELECT grid.ts, names.series,
    if(
        minute(grid.ts) = 0,
        a.value,
        a.value - minute(grid.ts) // 15 * (((a.value - b.value + 180) % 360 + 360) % 360 - 180) / 4
    ) AS value
FROM grid
JOIN (SELECT DISTINCT series FROM cells) AS names ON true
LEFT JOIN cells AS a ON a.series = names.series AND a.ts = date_trunc('hour', grid.ts)
LEFT JOIN cells AS b ON b.series = names.series AND b.ts = date_trunc('hour', grid.ts) + INTERVAL 1 HOUR
