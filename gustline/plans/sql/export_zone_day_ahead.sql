WITH winners AS (
    SELECT datetime AS ts, mapcode, aggregatedgenerationforecast AS value
    FROM generation_forecast
    WHERE datetime >= TIMESTAMP '2018-01-01' AND resolutioncode = 'PT15M' AND areatypecode = 'CTA'
        AND productiontype = 'Wind Onshore' AND mapcode LIKE 'DE_%'
    QUALIFY row_number() OVER (
        PARTITION BY datetime, mapcode ORDER BY updatetime DESC NULLS LAST, value DESC NULLS LAST
    ) = 1
)
SELECT ts, mapcode, value
FROM (SELECT DISTINCT ts FROM winners)
JOIN (SELECT DISTINCT mapcode FROM winners) ON true
LEFT JOIN winners USING (ts, mapcode)
