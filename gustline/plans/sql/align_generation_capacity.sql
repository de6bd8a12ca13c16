WITH output AS (
    SELECT ts,
        max(value) FILTER (mapcode = 'DE_50HzT') AS de_50hzt,
        max(value) FILTER (mapcode = 'DE_Amprion') AS de_amprion,
        max(value) FILTER (mapcode = 'DE_TenneT_GER') AS de_tennet_ger,
        max(value) FILTER (mapcode = 'DE_TransnetBW') AS de_transnetbw
    FROM $export_zone_generation
    GROUP BY ts
), capacity AS (
    SELECT datum AS ts, cap_50hzt, cap_amp, cap_tbw, cap_ten
    FROM (SELECT * FROM $capacity_data ORDER BY line_no DESC LIMIT 3)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY datum)
)
SELECT * FROM output FULL JOIN capacity USING (ts)
