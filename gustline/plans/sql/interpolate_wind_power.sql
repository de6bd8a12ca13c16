WITH power AS (FROM $export_wind_power), grid AS (
    SELECT ts, row_number() OVER (ORDER BY ts) AS i FROM (SELECT DISTINCT ts FROM $export_zone_generation)
), neighbours AS (
    SELECT ts, series, i, value AS own,
        max(if(value IS NULL, NULL, i)) OVER earlier AS i0, last_value(value IGNORE NULLS) OVER earlier AS x0,
        min(if(value IS NULL, NULL, i)) OVER later AS i1, last_value(value IGNORE NULLS) OVER later AS x1
    FROM grid JOIN (SELECT DISTINCT series FROM power) ON true LEFT JOIN power USING (ts, series)
    WINDOW earlier AS (PARTITION BY series ORDER BY i), later AS (PARTITION BY series ORDER BY i DESC)
)
SELECT ts, series, coalesce(own, if(i - i0 <= 4, x0 + (x1 - x0) / (i1 - i0) * (i - i0), NULL)) AS value,
    own IS NULL AND value IS NOT NULL AS interpolated
FROM neighbours
