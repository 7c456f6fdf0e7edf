-- uses: price_column
WITH calls AS (
  SELECT symbol, strategy, ts, arg_max(signal, signal_id) AS called
  FROM supplied_signals
  WHERE strategy IS NOT NULL AND ts IS NOT NULL AND signal IN (0, 1)
  GROUP BY symbol, strategy, ts
), priced AS (
  SELECT * FROM price_column JOIN (SELECT DISTINCT symbol, strategy FROM calls) USING (symbol)
), signals AS (
  SELECT priced.*, coalesce(called, 0) AS signal
  FROM priced ASOF LEFT JOIN calls USING (symbol, strategy, ts)
), trades AS (
  SELECT *, signal * CAST(1000 AS BIGINT) AS shares, shares - lag(shares) OVER account AS traded
  FROM signals
  WINDOW account AS (PARTITION BY symbol, strategy ORDER BY ts)
), balances AS (
  SELECT *, shares * price AS holdings,
         100000 - sum(coalesce(traded, 0) * price) OVER account AS cash,
         cash + holdings AS total
  FROM trades
  WINDOW account AS (PARTITION BY symbol, strategy ORDER BY ts)
), accounts AS (
  SELECT *, lag(total) OVER account AS total_before,
         CASE WHEN abs(total_before) > 1e-6 THEN total / total_before - 1 END AS returns
  FROM balances
  WINDOW account AS (PARTITION BY symbol, strategy ORDER BY ts)
)
SELECT * FROM accounts
