-- uses: measure_values
WITH prices AS (
  SELECT symbol, measure, ts, value AS price
  FROM measure_values
  WHERE measure <> 'volume' AND value IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, measure ORDER BY ts) AS row_no FROM prices
), weighted AS (
  SELECT symbol, measure, now.ts, now.price,
         weighted_avg(past.price, pow(1 - 2 / 181, now.row_no - past.row_no)) AS ewm
  FROM numbered now JOIN numbered past USING (symbol, measure)
  WHERE past.row_no <= now.row_no
  GROUP BY symbol, measure, now.ts, now.price
), lines AS (
  SELECT *, avg(price) OVER slow AS long_mean, stddev_samp(price) OVER slow AS stdev,
         avg(price) OVER fast AS short_mean
  FROM weighted
  WINDOW slow AS (PARTITION BY symbol, measure ORDER BY ts ROWS 179 PRECEDING),
         fast AS (PARTITION BY symbol, measure ORDER BY ts ROWS 89 PRECEDING)
), signals AS (
  SELECT symbol, measure, unnest(['mac', 'dmac', 'emac', 'mr']) AS strategy, ts, price,
         unnest([long_mean, short_mean, ewm, long_mean]) AS avg,
         CAST(unnest([
           price - long_mean > 1e-9, short_mean - long_mean > 1e-9, price - ewm > 1e-9,
           (stdev > 1e-9 AND (price - long_mean) / stdev >= 0.999999999) IS TRUE
         ]) AS INT) AS signal
  FROM lines
), trades AS (
  SELECT *, signal * CAST(1000 AS BIGINT) AS shares, shares - lag(shares) OVER account AS traded
  FROM signals
  WINDOW account AS (PARTITION BY symbol, measure, strategy ORDER BY ts)
), balances AS (
  SELECT *, shares * price AS holdings,
         100000 - sum(coalesce(traded, 0) * price) OVER account AS cash,
         cash + holdings AS total
  FROM trades
  WINDOW account AS (PARTITION BY symbol, measure, strategy ORDER BY ts)
), accounts AS (
  SELECT *, lag(total) OVER account AS total_before,
         CASE WHEN abs(total_before) > 1e-6 THEN total / total_before - 1 END AS returns
  FROM balances
  WINDOW account AS (PARTITION BY symbol, measure, strategy ORDER BY ts)
)
SELECT symbol, measure, strategy,
       arg_max(total, ts) AS final_value, max(total) AS max_value, min(total) AS min_value,
       CASE WHEN stddev_samp(returns) > 1e-12
            THEN sqrt(252) * avg(returns) / stddev_samp(returns) END AS sharpe
FROM accounts
GROUP BY symbol, measure, strategy
