-- uses: merge_bar_feed
SELECT symbol, count(*) AS stored_bars, min(ts) AS first_ts, max(ts) AS last_ts,
       max(fetch_id) AS last_fetch_id, count(*) FILTER (isfinite(adj_close)) AS priced_bars,
       arg_min(adj_close, ts) FILTER (isfinite(adj_close)) AS first_price,
       arg_max(adj_close, ts) FILTER (isfinite(adj_close)) AS last_price,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated
FROM merge_bar_feed
GROUP BY symbol
