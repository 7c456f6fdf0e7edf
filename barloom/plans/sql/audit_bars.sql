-- uses: current_bars
WITH versions AS (
  SELECT symbol, ts, count(*) AS copies, count(DISTINCT fetch_id) AS fetches FROM bars GROUP BY ALL
)
SELECT symbol,
       CAST(sum(copies) AS BIGINT) AS raw_rows,
       CAST(sum(copies - fetches) AS BIGINT) AS repeated_rows,
       count(*) AS current_bars,
       count(*) FILTER (fetches > 1) AS restated_bars,
       count(*) FILTER (isfinite(adj_close) IS NOT TRUE) AS unpriced,
       count(*) FILTER ((isfinite(high) AND isfinite(low) AND isfinite(open) AND isfinite(close)
                         AND isfinite(volume) AND isfinite(adj_close)) IS NOT TRUE) AS incomplete,
       count(*) FILTER (isfinite(adj_close) AND adj_close <= 0) AS nonpositive,
       count(*) FILTER (isfinite(high) AND isfinite(low) AND high < low) AS inverted,
       count(*) FILTER (isfinite(volume) AND volume < 0) AS negative_volume
FROM current_bars JOIN versions USING (symbol, ts)
GROUP BY symbol
