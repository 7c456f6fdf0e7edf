-- uses: cointegration_test
WITH RECURSIVE links AS (
  SELECT symbol, pair_symbol FROM cointegration_test WHERE cointegrated AND symbol <> pair_symbol
  UNION
  SELECT pair_symbol, symbol FROM cointegration_test WHERE cointegrated AND symbol <> pair_symbol
), reach AS (
  SELECT symbol AS origin, symbol FROM links
  UNION
  SELECT origin, pair_symbol FROM reach JOIN links USING (symbol)
)
SELECT origin AS symbol, min(reach.symbol) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.symbol = origin) AS links
FROM reach
GROUP BY origin
