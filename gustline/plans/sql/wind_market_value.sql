WITH wind AS (
    SELECT *, value * CASE resolutioncode WHEN 'PT15M' THEN 0.25 WHEN 'PT30M' THEN 0.5 WHEN 'PT60M' THEN 1 END AS energy
    FROM $latest_generation
    WHERE productiontype = 'Wind Onshore' AND areatypecode = 'BZN'
), hourly AS (
    SELECT mapcode, currency, datetime AS hour_start, price
    FROM prices
    WHERE areatypecode = 'BZN' AND resolutioncode = 'PT60M' AND currency IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY mapcode, currency, datetime ORDER BY updatetime DESC NULLS LAST, price DESC NULLS LAST
    ) = 1
)
SELECT wind.mapcode, resolutioncode, currency, date_trunc('month', datetime)::DATE AS month_start,
    sum(energy) AS energy_mwh, sum(energy * price) AS revenue,
    sum(energy * price) / nullif(sum(energy), 0) AS capture_price
FROM wind JOIN hourly ON wind.mapcode = hourly.mapcode AND date_trunc('hour', datetime) = hour_start
WHERE energy IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
