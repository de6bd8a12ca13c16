SELECT series, count(*) AS pairs, avg(abs(scoring.value - training.value)) AS mean_abs_diff,
    max(abs(scoring.value - training.value)) AS max_abs_diff, avg(training.value) AS training_mean
FROM $interpolate_wind_power AS training JOIN $filled_scoring_grid AS scoring USING (ts, series)
WHERE training.value IS NOT NULL
GROUP BY series
