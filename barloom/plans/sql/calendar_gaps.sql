-- uses: date_bounds
WITH calendar AS (
  SELECT market_day, row_number() OVER (ORDER BY market_day) AS day_no FROM market_days
), missing AS (
  SELECT b.symbol, market_day,
         day_no - row_number() OVER (PARTITION BY b.symbol ORDER BY day_no) AS run
  FROM date_bounds b
  JOIN calendar ON market_day BETWEEN CAST(first_ts AS DATE) AND CAST(last_ts AS DATE)
  ANTI JOIN price_column p ON p.symbol = b.symbol AND CAST(p.ts AS DATE) = market_day
)
SELECT symbol, min(market_day) AS gap_start, max(market_day) AS gap_end, count(*) AS missing_days
FROM missing
GROUP BY symbol, run
