SELECT mapcode, areatypecode, resolutioncode, productiontype, datetime, forecast.value - actual.value AS error
FROM $latest_generation AS actual
JOIN $latest_generation_forecast AS forecast
    USING (mapcode, areatypecode, resolutioncode, productiontype, datetime)
WHERE forecast.value IS NOT NULL AND actual.value IS NOT NULL
