SELECT line_no, datum, from_end, unnest(['50HzT', 'AMP', 'TBW', 'TEN']) AS zone,
    unnest([cap_50hzt, cap_amp, cap_tbw, cap_ten]) AS mw
FROM (SELECT *, row_number() OVER (ORDER BY line_no DESC) AS from_end FROM $capacity_data)
