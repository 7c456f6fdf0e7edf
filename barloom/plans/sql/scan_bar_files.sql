-- uses: measure_values
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, symbol,
       count(DISTINCT ts) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (value IS NULL) AS null_values,
       sum(value) FILTER (measure = 'adj_close') AS sum_adj_close,
       sum(value) FILTER (measure = 'volume') AS sum_volume
FROM measure_values
WHERE CAST(ts AS DATE) BETWEEN DATE '2010-10-01' AND DATE '2021-01-01'
GROUP BY symbol
