WITH output AS (FROM $export_zone_generation)
SELECT ts, mapcode AS series, last_value(value IGNORE NULLS) OVER (PARTITION BY mapcode ORDER BY ts) AS value
FROM (SELECT DISTINCT ts FROM output) JOIN $zones ON true LEFT JOIN output USING (ts, mapcode)
UNION ALL
SELECT ts, zone, share FROM $capacity_asof
UNION ALL
SELECT ts, series, value FROM $interpolate_wind_power
