-- uses: measure_values
SELECT study_id, v.measure, symbol,
       count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM studies JOIN measure_values v USING (symbol)
WHERE CAST(ts AS DATE) BETWEEN start_date AND end_date
GROUP BY study_id, v.measure, symbol
