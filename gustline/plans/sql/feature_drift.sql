WITH recent AS (
    SELECT zone, series AS feature, count(value) AS known, avg(value) AS recent_mean, stddev_samp(value) AS recent_std
    FROM $resample_scoring_grid JOIN $zones ON true
    GROUP BY ALL
)
SELECT zone, feature, CASE WHEN known IS NULL THEN 'vanished' WHEN weights IS NULL THEN 'new' ELSE 'both' END AS status,
    coalesce(known, 0) AS value_count, recent_mean, recent_std, (recent_mean - mean) / nullif(std, 0) AS shift
FROM recent FULL JOIN model_features USING (zone, feature)
