WITH winners AS (FROM $latest_generation)
SELECT mapcode, areatypecode, resolutioncode, productiontype, datetime AS ts,
    last_value(winners.value IGNORE NULLS) OVER earlier AS value,
    max(if(winners.value IS NULL, NULL, datetime)) OVER earlier AS observed_at
FROM (SELECT DISTINCT mapcode, areatypecode, resolutioncode, productiontype FROM winners)
JOIN (SELECT DISTINCT resolutioncode, datetime FROM winners) USING (resolutioncode)
LEFT JOIN winners USING (mapcode, areatypecode, resolutioncode, productiontype, datetime)
WINDOW earlier AS (PARTITION BY mapcode, areatypecode, resolutioncode, productiontype ORDER BY datetime)
