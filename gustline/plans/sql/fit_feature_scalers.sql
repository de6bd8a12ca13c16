SELECT zone, feature, (row_number() OVER (PARTITION BY zone ORDER BY feature) - 1)::INT AS position,
    count(seen) AS value_count, avg(seen) AS mean,
    if(count(seen) > 1 AND min(seen) = max(seen), 0, stddev_samp(seen)) AS std
FROM (SELECT *, if(split = 'train', value, NULL) AS seen FROM $labelled_cells)
GROUP BY zone, feature
