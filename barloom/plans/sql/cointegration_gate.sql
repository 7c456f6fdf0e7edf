-- uses: pairs_trading
WITH signals AS (
  SELECT symbol, pair_symbol, ts, cointegrated, price, if(cointegrated, signal, 0) AS signal
  FROM pairs_trading JOIN cointegration_test USING (symbol, pair_symbol)
)
SELECT *, signal - lag(signal) OVER (PARTITION BY symbol, pair_symbol ORDER BY ts) AS position
FROM signals
