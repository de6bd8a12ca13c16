WITH RECURSIVE input_weights AS (
    SELECT zone, feature, generate_subscripts(weights, 1) AS unit, unnest(weights) AS weight FROM model_features
), later_weights AS (
    SELECT zone, layer, unit, bias, generate_subscripts(weights, 1) AS source, unnest(weights) AS weight
    FROM model_layers
), depths AS (
    SELECT zone, max(layer) AS depth FROM model_layers GROUP BY zone
), sums AS (
    SELECT zone, ts, layer, unit::INT AS unit, bias + sum(value * weight) AS total
    FROM $prepare_scoring_features JOIN input_weights USING (zone, feature) JOIN model_layers USING (zone, unit)
    WHERE layer = 1
    GROUP BY zone, ts, layer, unit, bias
    UNION ALL
    SELECT w.zone, ts, w.layer, w.unit,
        w.bias + sum(weight * if(total > 0 OR sums.layer = depth - 1, total, exp(total) - 1))
    FROM sums
    JOIN depths USING (zone)
    JOIN later_weights AS w ON w.zone = sums.zone AND w.layer = sums.layer + 1 AND w.source = sums.unit
    GROUP BY w.zone, ts, w.layer, w.unit, w.bias
)
SELECT zone, ts, total AS forecast FROM sums JOIN depths USING (zone) WHERE layer = depth
