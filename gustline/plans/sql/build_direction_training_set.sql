WITH cells AS (FROM $build_training_set), power AS (
    SELECT ts, left(series, -3) AS stationid FROM cells WHERE suffix(series, '_vw')
)
SELECT 'components' AS feature_set, * FROM cells WHERE NOT suffix(series, '_vw')
UNION ALL
SELECT 'components', ts, stationid || unnest(['_vw_sin', '_vw_cos']),
    round_even(unnest([vw_sin, vw_cos]) * 100, 0) / 100
FROM power JOIN $wind_power_components USING (ts, stationid)
UNION ALL
SELECT 'sectors', * FROM cells
UNION ALL
SELECT 'sectors', power.ts, stationid || unnest(['_north', '_east', '_south', '_west']),
    unnest([coalesce(north, 0), coalesce(east, 0), coalesce(south, 0), coalesce(west, 0)])
FROM power LEFT JOIN $direction_sectors AS sectors ON sectors.ts = power.ts AND series = stationid || '_dd'
