SELECT stationid, forecast_timestamp, sum(copies)::BIGINT AS row_count, count(*) AS variants
FROM (
    SELECT stationid, forecast_timestamp, pppp, ttt, td, ff, dd, count(*) AS copies
    FROM $listed_history
    GROUP BY ALL
)
GROUP BY ALL
HAVING row_count > 1
