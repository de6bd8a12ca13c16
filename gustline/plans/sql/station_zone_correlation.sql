SELECT zone, row_number() OVER (PARTITION BY zone ORDER BY corr(value, label) DESC, feature)::INT AS place,
    feature, count(*) AS pairs, corr(value, label) AS correlation
FROM $labelled_cells
WHERE value IS NOT NULL
GROUP BY zone, feature
HAVING min(value) < max(value) AND min(label) < max(label)
QUALIFY place <= 10
