-- uses: strategy_panel
WITH current_run AS (
  SELECT * FROM strategy_panel
  WINDOW later AS (PARTITION BY symbol, strategy ORDER BY ts DESC)
  QUALIFY min(signal) OVER later = max(signal) OVER later
)
SELECT symbol, strategy, max(ts) AS ts, arg_max(price, ts) AS price, max(signal) AS signal,
       min(ts) AS since_ts, arg_min(price, ts) AS since_price, count(*) AS run_rows
FROM current_run
GROUP BY symbol, strategy
