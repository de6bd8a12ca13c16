SELECT ts, series, floor(((value + 45) % 360 + 360) % 360 / 90)::INT AS sector,
    if(sector = 0, 1, 0) AS north, if(sector = 1, 1, 0) AS east,
    if(sector = 2, 1, 0) AS south, if(sector = 3, 1, 0) AS west
FROM $interpolate_direction
