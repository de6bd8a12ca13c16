SELECT forecast_timestamp, time_of_prediction, stationid, pppp, ttt, td, ff, pd, phi, rf, rho, vw,
    sin(radians(dd)) AS sinus, cos(radians(dd)) AS cosinus
FROM $forecast_air
