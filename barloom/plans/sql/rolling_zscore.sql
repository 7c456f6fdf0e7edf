-- uses: measure_values
SELECT symbol, measure, ts, value,
       avg(value) OVER recent AS avg,
       CASE WHEN stddev_samp(value) OVER recent <= 1e-9 THEN 0
            ELSE stddev_samp(value) OVER recent END AS stdev,
       (value - avg) / nullif(stdev, 0) AS z_score
FROM measure_values
WHERE value IS NOT NULL
WINDOW recent AS (PARTITION BY symbol, measure ORDER BY ts ROWS 179 PRECEDING)
