WITH counts AS (
    SELECT ts, count(*) AS series_count, count(value) AS value_count,
        count(value) * 3221 < count(*) * 3000 AS is_sparse
    FROM $aligned_training_series
    GROUP BY ts
)
SELECT ts, series_count, value_count,
    CASE
        WHEN is_sparse THEN 'sparse'
        WHEN row_number() OVER (PARTITION BY is_sparse ORDER BY ts DESC) <= 96 THEN 'tail'
        ELSE 'kept'
    END AS verdict
FROM counts
