-- uses: price_column
WITH means AS (
  SELECT *, avg(price) OVER (PARTITION BY symbol, size ORDER BY ts ROWS size - 1 PRECEDING) AS mean
  FROM (SELECT *, unnest([90, 180, 365, 730, 1825, 4015]) AS size FROM price_column)
), signals AS (
  SELECT symbol, fast.size AS short_window, slow.size AS long_window, ts, fast.price,
         CAST(fast.mean - slow.mean > 1e-9 AS INT) AS signal
  FROM means fast JOIN means slow USING (symbol, ts)
  WHERE fast.size < slow.size
), trades AS (
  SELECT *, signal * CAST(1000 AS BIGINT) AS shares, shares - lag(shares) OVER account AS traded
  FROM signals
  WINDOW account AS (PARTITION BY symbol, short_window, long_window ORDER BY ts)
), balances AS (
  SELECT *, shares * price AS holdings,
         100000 - sum(coalesce(traded, 0) * price) OVER account AS cash,
         cash + holdings AS total
  FROM trades
  WINDOW account AS (PARTITION BY symbol, short_window, long_window ORDER BY ts)
), accounts AS (
  SELECT *, lag(total) OVER account AS total_before,
         CASE WHEN abs(total_before) > 1e-6 THEN total / total_before - 1 END AS returns
  FROM balances
  WINDOW account AS (PARTITION BY symbol, short_window, long_window ORDER BY ts)
)
SELECT symbol, short_window, long_window,
       arg_max(total, ts) AS final_value, max(total) AS max_value, min(total) AS min_value,
       CASE WHEN stddev_samp(returns) > 1e-12
            THEN sqrt(252) * avg(returns) / stddev_samp(returns) END AS sharpe,
       CAST(row_number() OVER (
         PARTITION BY symbol ORDER BY round(final_value, 6) DESC, long_window, short_window
       ) AS INT) AS place
FROM accounts
GROUP BY symbol, short_window, long_window
