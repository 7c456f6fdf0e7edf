-- uses: price_series
WITH signals AS (
  SELECT now.symbol, now.ts, now.price,
         weighted_avg(past.price, pow(1 - 2 / 181, now.row_no - past.row_no)) AS avg,
         CAST(now.price - avg > 1e-9 AS INT) AS signal
  FROM price_series now
  JOIN price_series past ON past.symbol = now.symbol AND past.row_no <= now.row_no
  GROUP BY now.symbol, now.ts, now.price
)
SELECT *, signal - lag(signal) OVER (PARTITION BY symbol ORDER BY ts) AS position
FROM signals
