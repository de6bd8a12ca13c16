WITH days AS (
    SELECT unnest(generate_series(min(delivered_at)::DATE, max(delivered_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of
    FROM market_files
), due AS (
    SELECT as_of, if(day(as_of) < 3, as_of - INTERVAL 1 MONTH, as_of) AS in_month,
        unnest(['AggregatedGenerationPerType', 'DayAheadGenerationForecastWindSolar', 'DayAheadPrices']) AS dataset
    FROM days
), named AS (
    SELECT as_of, dataset, year(in_month)::INT AS year, month(in_month)::INT AS month,
        format('{}_{}_{}.csv', year(in_month), month(in_month), dataset) AS file_name
    FROM due
)
SELECT named.*, max(delivered_at) FILTER (delivered_at::DATE <= as_of) AS newest_delivery
FROM named LEFT JOIN market_files USING (file_name)
GROUP BY ALL
