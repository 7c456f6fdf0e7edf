-- uses: current_bars
SELECT symbol, CAST(ts AS DATE) AS bar_date,
       max(high) FILTER (isfinite(high)) AS high,
       min(low) FILTER (isfinite(low)) AS low,
       arg_min(open, ts) FILTER (isfinite(open)) AS open,
       arg_max(close, ts) FILTER (isfinite(close)) AS close,
       sum(volume) FILTER (isfinite(volume)) AS volume,
       arg_max(adj_close, ts) FILTER (isfinite(adj_close)) AS adj_close,
       count(*) AS n
FROM current_bars
GROUP BY symbol, bar_date
