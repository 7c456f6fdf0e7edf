-- uses: one_symbol_ledger
WITH falls AS (
  SELECT *, round(max(total) OVER (PARTITION BY symbol, strategy ORDER BY ts) - total, 6) AS fall
  FROM one_symbol_ledger
), dated AS (
  SELECT *, max(ts) FILTER (fall = 0) OVER account AS last_peak,
         row_no - max(row_no) FILTER (fall = 0) OVER account AS underwater
  FROM falls
  WINDOW account AS (PARTITION BY symbol, strategy ORDER BY ts)
)
SELECT symbol, strategy, max(fall) AS max_drawdown,
       first(last_peak ORDER BY fall DESC, ts) FILTER (fall > 0) AS peak_ts,
       first(ts ORDER BY fall DESC, ts) FILTER (fall > 0) AS trough_ts,
       max(underwater) AS longest_underwater
FROM dated
GROUP BY symbol, strategy
