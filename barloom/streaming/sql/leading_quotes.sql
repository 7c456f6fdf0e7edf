-- uses: priced_quotes
-- The quotes whose time is later than that of every earlier quote of their symbol.
SELECT symbol, ts, price
FROM priced_quotes
QUALIFY (ts <= max(ts) OVER (
  PARTITION BY symbol ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)) IS NOT TRUE
