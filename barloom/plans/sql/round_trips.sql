-- uses: one_symbol_ledger
WITH ahead AS (
  SELECT *, lead(ts) OVER account AS next_ts,
         coalesce(lead(price) OVER account, price) AS next_price,
         row_no - sum(signal) OVER account AS run
  FROM one_symbol_ledger
  WINDOW account AS (PARTITION BY symbol, strategy ORDER BY ts)
)
SELECT symbol, strategy, min(ts) AS entry_ts, arg_min(price, ts) AS entry_price,
       last(next_ts ORDER BY ts) AS exit_ts, arg_max(next_price, ts) AS exit_price,
       count(*) AS rows_held, 1000 * (exit_price - entry_price) AS profit
FROM ahead
WHERE signal = 1
GROUP BY symbol, strategy, run
