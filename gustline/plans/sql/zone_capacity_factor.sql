WITH quarter_hours AS (
    SELECT zone, ts, value, first(mw ORDER BY datum DESC, line_no DESC) AS capacity
    FROM $export_zone_generation JOIN $zones USING (mapcode) JOIN $capacity_cells USING (zone)
    WHERE value IS NOT NULL AND mw IS NOT NULL AND datum <= ts
    GROUP BY zone, ts, value
)
SELECT zone, ts::DATE AS utc_date, count(*) AS quarter_hours, sum(value) / 4 AS energy_mwh,
    sum(value) / sum(capacity) AS capacity_factor
FROM quarter_hours
WHERE capacity > 0
GROUP BY ALL
