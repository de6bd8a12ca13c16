WITH cells AS (FROM $build_training_set), labels AS (
    SELECT zone, ts, value AS label,
        if(row_number() OVER (PARTITION BY zone ORDER BY ts) <= 9 * count(*) OVER (PARTITION BY zone) // 10, 'train', 'test')
            AS split
    FROM cells JOIN $zones ON series = mapcode
    WHERE value IS NOT NULL
)
SELECT zone, ts, label, split, series AS feature, value
FROM labels JOIN cells USING (ts)
WHERE ends_with(series, '_vw')
