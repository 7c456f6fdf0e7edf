-- uses: dual_ma_crossover
WITH trades AS (
  SELECT *, signal * CAST(1000 AS BIGINT) AS shares, shares - lag(shares) OVER account AS traded
  FROM dual_ma_crossover
  WINDOW account AS (PARTITION BY symbol ORDER BY ts)
), balances AS (
  SELECT *, shares * price AS holdings,
         100000 - sum(coalesce(traded, 0) * price) OVER account AS cash,
         cash + holdings AS total
  FROM trades
  WINDOW account AS (PARTITION BY symbol ORDER BY ts)
), accounts AS (
  SELECT *, lag(total) OVER account AS total_before,
         CASE WHEN abs(total_before) > 1e-6 THEN total / total_before - 1 END AS returns
  FROM balances
  WINDOW account AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol,
       arg_max(total, ts) AS final_value, max(total) AS max_value, min(total) AS min_value,
       CASE WHEN stddev_samp(returns) > 1e-12
            THEN sqrt(252) * avg(returns) / stddev_samp(returns) END AS sharpe
FROM accounts
GROUP BY symbol
