-- uses: measure_values
SELECT study_id, ts, value AS price
FROM studies JOIN measure_values USING (symbol, measure)
WHERE CAST(ts AS DATE) BETWEEN start_date AND end_date AND value IS NOT NULL
