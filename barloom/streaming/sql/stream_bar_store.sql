SELECT symbol, ts, high, low, open, close, volume, adj_close, fetch_id, fetched_at,
       min(fetch_id) OVER (PARTITION BY symbol, ts) AS first_fetch_id
FROM bar_feed
WHERE symbol IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetch_id DESC) = 1
