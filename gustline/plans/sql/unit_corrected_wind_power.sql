WITH celsius AS (
    SELECT *, ttt - 273.15e0 AS t, td - 273.15e0 AS d FROM $forecast_air
), humidity AS (
    SELECT *,
        exp(17.5043e0 * d / nullif(241.2e0 + d, 0) - 17.5043e0 * t / nullif(241.2e0 + t, 0)) AS phi_si,
        611.2e0 * exp(17.62e0 * t / nullif(243.12e0 + t, 0)) AS pd_si
    FROM celsius
), gas AS (
    SELECT *,
        287.058e0 / nullif(1 - phi_si * (pd_si / nullif(pppp, 0)) * (1 - 287.058e0 / 461.523e0), 0) AS rf_si
    FROM humidity
)
SELECT forecast_timestamp, time_of_prediction, stationid, 100 * phi_si AS humidity_percent,
    pppp / nullif(ttt * rf_si, 0) AS rho_si, rho_si / 2 * ff * ff * ff AS vw_si, vw
FROM gas
