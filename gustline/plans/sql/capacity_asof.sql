WITH cells AS (SELECT * FROM $capacity_cells WHERE from_end <= 3)
SELECT ts, zone,
    first(mw ORDER BY datum DESC, line_no DESC) FILTER (datum <= ts AND mw IS NOT NULL) AS capacity_mw,
    capacity_mw / nullif(max(mw), 0) AS share
FROM (SELECT DISTINCT ts FROM $export_zone_generation)
JOIN $zones ON true
LEFT JOIN cells USING (zone)
GROUP BY ts, zone
