-- uses: leading_quotes, date_bounds
WITH accepted AS (
  SELECT symbol, ts, price
  FROM leading_quotes LEFT JOIN date_bounds USING (symbol)
  WHERE last_ts IS NULL OR ts > last_ts
), prices AS (
  SELECT * FROM price_column UNION ALL SELECT * FROM accepted
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS row_no FROM prices
), weighted AS (
  SELECT symbol, now.ts, now.price,
         weighted_avg(past.price, pow(1 - 2 / 181, now.row_no - past.row_no)) AS ewm
  FROM numbered now JOIN numbered past USING (symbol)
  WHERE past.row_no <= now.row_no
  GROUP BY symbol, now.ts, now.price
), lines AS (
  SELECT *, avg(price) OVER slow AS long_mean, stddev_samp(price) OVER slow AS stdev,
         avg(price) OVER fast AS short_mean
  FROM weighted
  WINDOW slow AS (PARTITION BY symbol ORDER BY ts ROWS 179 PRECEDING),
         fast AS (PARTITION BY symbol ORDER BY ts ROWS 89 PRECEDING)
), signals AS (
  SELECT symbol, unnest(['mac', 'dmac', 'emac', 'mr']) AS strategy, ts, price,
         unnest([long_mean, short_mean, ewm, long_mean]) AS avg,
         CAST(unnest([
           price - long_mean > 1e-9, short_mean - long_mean > 1e-9, price - ewm > 1e-9,
           (stdev > 1e-9 AND (price - long_mean) / stdev >= 0.999999999) IS TRUE
         ]) AS INT) AS signal
  FROM lines
), positions AS (
  SELECT *, signal - lag(signal) OVER (PARTITION BY symbol, strategy ORDER BY ts) AS position
  FROM signals
)
SELECT * FROM positions SEMI JOIN accepted USING (symbol, ts)
