WITH leads AS (
    SELECT time_of_prediction AS run, lead_hours,
        lead_hours IS NULL OR run = (SELECT max(time_of_prediction) FROM forecasts) AS is_safe
    FROM $forecast_air
    WHERE run IS NOT NULL
)
SELECT run, count(*) AS row_count, count(*) FILTER (is_safe OR lead_hours = 1) AS kept_lead_one,
    count(*) FILTER (is_safe OR lead_hours IN (13, 37) OR (lead_hours > 0 AND lead_hours % 24 = 1)) AS kept_day_ahead
FROM leads
GROUP BY run
