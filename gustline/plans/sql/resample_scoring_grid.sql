WITH means AS (
    SELECT stationid || '_vw' AS series, forecast_timestamp, avg(vw) AS vw,
        time_bucket(INTERVAL 15 MINUTE, forecast_timestamp) AS ts
    FROM $scoring_input_sql
    WHERE forecast_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT ts, series, first(vw ORDER BY forecast_timestamp) FILTER (vw IS NOT NULL) AS value
FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM means)
JOIN (SELECT DISTINCT series FROM means) ON true
LEFT JOIN means USING (ts, series)
GROUP BY ts, series
