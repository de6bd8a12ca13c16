SELECT ts, stationid || '_dd' AS series, dd AS value FROM $join_power_direction
