WITH power AS (FROM $filled_scoring_grid), scaled AS (
    SELECT zone, times.ts, feature, round_even((value - mean) / nullif(std, 0) * 100, 0) / 100 AS score
    FROM (SELECT DISTINCT ts FROM power) AS times
    JOIN model_features ON true
    LEFT JOIN power ON power.ts = times.ts AND series = feature
)
SELECT zone, ts, feature, coalesce(score, min(score) OVER (PARTITION BY zone)) AS value, score IS NULL AS filled
FROM scaled
