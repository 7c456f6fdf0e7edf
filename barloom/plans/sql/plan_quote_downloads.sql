-- uses: merge_bar_feed, load_quote_downloads
WITH days AS (
  SELECT market_day, row_number() OVER (ORDER BY market_day) AS day_no FROM market_days
), needs AS (
  SELECT DISTINCT study_id, unnest([symbol, pair_symbol]) AS symbol, market_day, day_no
  FROM studies JOIN days ON market_day BETWEEN start_date AND end_date
), held AS (
  SELECT symbol, CAST(ts AS DATE) AS market_day FROM merge_bar_feed WHERE isfinite(adj_close)
  UNION
  SELECT symbol, CAST(ts AS DATE) FROM load_quote_downloads WHERE isfinite(adj_close)
), missing AS (
  SELECT *, day_no - dense_rank() OVER (PARTITION BY symbol ORDER BY day_no) AS run
  FROM needs ANTI JOIN held USING (symbol, market_day)
  WHERE symbol IS NOT NULL
), runs AS (
  SELECT symbol, min(market_day) AS start_date, max(market_day) AS end_date,
         count(DISTINCT market_day) AS missing_days, count(DISTINCT study_id) AS waiting_studies
  FROM missing
  GROUP BY symbol, run
)
SELECT *, (
  SELECT count(DISTINCT fetch_id)
  FROM downloads JOIN days ON market_day BETWEEN downloads.start_date AND downloads.end_date
  WHERE downloads.symbol = runs.symbol AND market_day BETWEEN runs.start_date AND runs.end_date
) AS earlier_requests
FROM runs
