SELECT DISTINCT fetch_id, symbol, ts, adj_close AS price
FROM bar_feed
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(adj_close)
