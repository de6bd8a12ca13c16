SELECT mapcode, areatypecode, resolutioncode, productiontype, datetime, actualgenerationoutput AS value
FROM generation
WHERE mapcode IS NOT NULL AND areatypecode IS NOT NULL AND resolutioncode IS NOT NULL
    AND productiontype IS NOT NULL AND datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mapcode, areatypecode, resolutioncode, productiontype, datetime
    ORDER BY updatetime DESC NULLS LAST, value DESC NULLS LAST
) = 1
