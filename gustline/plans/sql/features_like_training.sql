SELECT zone, ts, feature, coalesce((round_even(value * 100, 0) / 100 - mean) / nullif(std, 0), 0) AS value
FROM $interpolate_wind_power JOIN model_features ON feature = series
WHERE ts >= TIMESTAMP '2020-05-10'
