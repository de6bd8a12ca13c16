SELECT series, count(value) AS value_count, min(ts) FILTER (value IS NOT NULL) AS first_ts,
    max(ts) FILTER (value IS NOT NULL) AS last_ts, count(value) >= 3000 AS kept
FROM $interpolate_wind_power
GROUP BY series
