-- uses: current_bars, summary_stats, compare_strategies, cointegration_test
WITH catalogue AS (
  SELECT symbol, count(*) AS stored_bars, min(ts) AS first_ts, max(ts) AS last_ts,
         max(fetch_id) AS last_fetch_id, count(*) FILTER (isfinite(adj_close)) AS priced_bars
  FROM current_bars
  GROUP BY symbol
), medians AS (
  SELECT symbol, p50 AS median_price FROM summary_stats WHERE measure = 'adj_close'
), winners AS (
  SELECT symbol, strategy, final_value FROM compare_strategies WHERE best_by_value
), main_pairs AS (
  SELECT symbol, arg_min(pair_symbol, pair_id) AS pair_symbol FROM pairs GROUP BY symbol
)
SELECT catalogue.*, median_price, strategy AS best_by_value, final_value, pair_symbol, cointegrated
FROM catalogue
LEFT JOIN medians USING (symbol)
LEFT JOIN winners USING (symbol)
LEFT JOIN main_pairs USING (symbol)
LEFT JOIN cointegration_test USING (symbol, pair_symbol)
