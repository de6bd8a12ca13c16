SELECT ts, stationid || '_vw' AS series, vw AS value FROM $join_power_direction
