SELECT stationid, floor(((dd + 45) % 360 + 360) % 360 / 90)::INT AS sector,
    count(*) AS row_count, avg(vw) AS mean_vw,
    count(*) / sum(count(*)) OVER (PARTITION BY stationid) AS time_share,
    sum(vw) / nullif(sum(sum(vw)) OVER (PARTITION BY stationid), 0) AS power_share
FROM $join_power_direction
WHERE dd IS NOT NULL
GROUP BY stationid, sector
