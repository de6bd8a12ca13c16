WITH cells AS (FROM $build_training_set), vectors AS (
    SELECT ts, coalesce(list(value ORDER BY series) FILTER (ends_with(series, '_vw')), []) AS features
    FROM cells
    GROUP BY ts
)
SELECT zone, ts, value AS label, features
FROM cells JOIN $zones ON series = mapcode JOIN vectors USING (ts)
WHERE value IS NOT NULL
