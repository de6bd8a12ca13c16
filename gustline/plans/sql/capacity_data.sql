SELECT line_no, try_cast(cells[1] AS TIMESTAMP) AS datum,
    try_cast(cells[2] AS DOUBLE) AS cap_50hzt, try_cast(cells[3] AS DOUBLE) AS cap_amp,
    try_cast(cells[4] AS DOUBLE) AS cap_tbw, try_cast(cells[5] AS DOUBLE) AS cap_ten
FROM (SELECT *, string_split(line, ';') AS cells FROM capacity_lines)
WHERE regexp_full_match(line, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(;(-?\d+(\.\d+)?)?){4}') AND datum IS NOT NULL
