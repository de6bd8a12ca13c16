SELECT zone, ts, feature, split,
    coalesce(
        if(min(seen) OVER own < max(seen) OVER own, (value - avg(seen) OVER own) / stddev_samp(seen) OVER own, NULL), 0
    ) AS value
FROM (SELECT *, if(split = 'train', value, NULL) AS seen FROM $labelled_cells)
WINDOW own AS (PARTITION BY zone, feature)
