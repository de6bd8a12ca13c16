WITH absent AS (
    SELECT unnest(generate_series(date_trunc('hour', min(time_of_prediction)), max(time_of_prediction), INTERVAL 1 HOUR)) AS run
    FROM forecasts
    EXCEPT
    SELECT time_of_prediction FROM forecasts
), named AS (
    SELECT run, strftime(run, 'MOSMIX_S_%Y%m%d%H_240.kmz') AS file_name
    FROM absent
    WHERE run >= (SELECT min(time_of_prediction) FROM forecasts)
)
SELECT run, file_name, count(archive_id) AS archives
FROM named LEFT JOIN run_archives USING (file_name)
GROUP BY ALL
