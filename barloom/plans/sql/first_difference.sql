-- uses: measure_values
SELECT symbol, measure, ts, value,
       value - lag(value) OVER (PARTITION BY symbol, measure ORDER BY ts) AS change
FROM measure_values
WHERE value IS NOT NULL
