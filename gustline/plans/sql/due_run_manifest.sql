WITH due AS (
    SELECT as_of, hours_back::INT AS hours_back, as_of - to_hours(hours_back) AS run,
        strftime(run, 'MOSMIX_S_%Y%m%d%H_240.kmz') AS file_name
    FROM (SELECT DISTINCT date_trunc('hour', arrived_at) AS as_of, unnest(range(3, 12)) AS hours_back FROM run_archives)
), checked AS (
    SELECT *, EXISTS (SELECT * FROM forecasts WHERE time_of_prediction = run) AS stored,
        (SELECT count(*) FROM run_archives AS a WHERE a.file_name = due.file_name AND arrived_at <= as_of) AS archives
    FROM due
)
SELECT *, NOT stored AND archives > 0 AS to_load FROM checked
