WITH cells AS (SELECT ts, stationid, avg(power) AS vw, min(dd) AS dd FROM $listed_history GROUP BY ALL)
SELECT ts, stationid, vw, dd
FROM (SELECT DISTINCT ts FROM cells)
JOIN (SELECT DISTINCT stationid FROM cells) ON true
LEFT JOIN cells USING (ts, stationid)
