WITH vapour AS (
    SELECT *,
        date_sub('hour', time_of_prediction, forecast_timestamp) AS lead_hours,
        6.112e0 * exp(17.62e0 * (ttt - 273.15e0) / nullif(243.12e0 + (ttt - 273.15e0), 0)) AS raw_pd,
        exp(17.5043e0 * td / nullif(241.2e0 + td, 0) - 17.5043e0 * ttt / nullif(241.2e0 + ttt, 0)) AS raw_phi
    FROM forecasts
), humidity AS (
    SELECT *, if(isfinite(raw_pd), raw_pd, NULL) AS pd, if(isfinite(raw_phi), raw_phi, NULL) AS phi FROM vapour
), gas AS (
    SELECT *, 287.058e0 / nullif(1 - phi * (pd / nullif(pppp, 0)) * (1 - 287.058e0 / 461.523e0), 0) AS rf
    FROM humidity
), density AS (
    SELECT *, pppp / nullif(ttt * rf, 0) AS rho FROM gas
)
SELECT *, if(isfinite(rho / 2 * ff * ff * ff), rho / 2 * ff * ff * ff, NULL) AS vw FROM density
