-- uses: price_column
WITH signals AS (
  SELECT *, avg(price) OVER recent AS avg,
         CASE WHEN stddev_samp(price) OVER recent <= 1e-9 THEN 0
              ELSE stddev_samp(price) OVER recent END AS stdev,
         (price - avg) / nullif(stdev, 0) AS z_score,
         CASE WHEN z_score >= 0.999999999 THEN 1 ELSE 0 END AS signal
  FROM price_column
  WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 179 PRECEDING)
)
SELECT *, signal - lag(signal) OVER (PARTITION BY symbol ORDER BY ts) AS position
FROM signals
