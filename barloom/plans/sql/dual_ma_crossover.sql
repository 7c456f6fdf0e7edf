-- uses: price_column
WITH signals AS (
  SELECT *, avg(price) OVER (PARTITION BY symbol ORDER BY ts ROWS 89 PRECEDING) AS avg,
         avg(price) OVER (PARTITION BY symbol ORDER BY ts ROWS 179 PRECEDING) AS lavg,
         CAST(avg - lavg > 1e-9 AS INT) AS signal
  FROM price_column
)
SELECT *, signal - lag(signal) OVER (PARTITION BY symbol ORDER BY ts) AS position
FROM signals
