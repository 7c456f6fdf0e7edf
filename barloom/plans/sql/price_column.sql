-- uses: current_bars
SELECT symbol, ts, adj_close AS price FROM current_bars WHERE isfinite(adj_close)
