SELECT ts, series, round_even(value * 100, 0) / 100 AS value
FROM $aligned_training_series
WHERE ts IN (SELECT ts FROM $trim_training_times WHERE verdict = 'kept')
