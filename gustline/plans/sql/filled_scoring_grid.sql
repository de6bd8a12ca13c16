WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts) AS i FROM $resample_scoring_grid
), neighbours AS (
    SELECT ts, series, i, value AS own,
        max(if(value IS NULL, NULL, i)) OVER earlier AS i0, last_value(value IGNORE NULLS) OVER earlier AS x0,
        min(if(value IS NULL, NULL, i)) OVER later AS i1, last_value(value IGNORE NULLS) OVER later AS x1
    FROM numbered
    WINDOW earlier AS (PARTITION BY series ORDER BY i), later AS (PARTITION BY series ORDER BY i DESC)
)
SELECT ts, series, coalesce(own, if(i - i0 <= 7, x0 + (x1 - x0) / (i1 - i0) * (i - i0), NULL), 0) AS value
FROM neighbours
