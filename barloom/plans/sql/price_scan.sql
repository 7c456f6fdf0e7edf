-- uses: current_bars
SELECT study_id, ts, symbol, high, low, open, close, volume, adj_close
FROM studies JOIN current_bars USING (symbol)
WHERE CAST(ts AS DATE) BETWEEN start_date AND end_date
