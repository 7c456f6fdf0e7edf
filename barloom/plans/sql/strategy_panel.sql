-- uses: one_symbol_signals, pairs_trading
WITH main_pairs AS (
  SELECT symbol, arg_min(pair_symbol, pair_id) AS pair_symbol FROM pairs GROUP BY symbol
), signals AS (
  SELECT * FROM one_symbol_signals
  UNION ALL BY NAME
  SELECT 'pt' AS strategy, * FROM pairs_trading JOIN main_pairs USING (symbol, pair_symbol)
)
SELECT symbol, strategy, ts, price, avg, lavg, stdev, spread, z_score, signal, position FROM signals
