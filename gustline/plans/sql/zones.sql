SELECT *
FROM (VALUES ('50HzT', 'DE_50HzT'), ('AMP', 'DE_Amprion'), ('TBW', 'DE_TransnetBW'), ('TEN', 'DE_TenneT_GER'))
    AS zones (zone, mapcode)
