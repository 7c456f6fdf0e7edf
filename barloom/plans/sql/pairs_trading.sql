-- uses: cointegration_test
WITH signals AS (
  SELECT symbol, pair_symbol, ts, price, spread,
         avg(spread) OVER recent AS avg,
         CASE WHEN stddev_samp(spread) OVER recent <= 1e-9 THEN 0
              ELSE stddev_samp(spread) OVER recent END AS stdev,
         (spread - avg) / nullif(stdev, 0) AS z_score,
         CASE WHEN z_score >= 0.999999999 THEN 1 ELSE 0 END AS signal
  FROM pair_spread JOIN cointegration_test USING (symbol, pair_symbol)
  WHERE cointegrated
  WINDOW recent AS (PARTITION BY symbol, pair_symbol ORDER BY ts ROWS 179 PRECEDING)
)
SELECT *, signal - lag(signal) OVER (PARTITION BY symbol, pair_symbol ORDER BY ts) AS position
FROM signals
UNION ALL
SELECT symbol, pair_symbol, ts, price, NULL, 1, 1, NULL, 1, 1
FROM pair_spread JOIN cointegration_test USING (symbol, pair_symbol)
WHERE NOT cointegrated
