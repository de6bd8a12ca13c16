SELECT series, min(ts) AS first_ts, list(value ORDER BY ts) AS directions
FROM $interpolate_direction
GROUP BY series
