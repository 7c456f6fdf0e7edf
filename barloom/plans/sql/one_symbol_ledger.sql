-- uses: one_symbol_signals
WITH trades AS (
  SELECT *, signal * CAST(1000 AS BIGINT) AS shares, shares - lag(shares) OVER account AS traded
  FROM one_symbol_signals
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
SELECT *, row_number() OVER (PARTITION BY symbol, strategy ORDER BY ts) AS row_no FROM accounts
