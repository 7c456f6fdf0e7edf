-- uses: current_bars
-- One row per current bar and measure, with a value that is not finite made null.
SELECT symbol, ts, measure, CASE WHEN isfinite(value) THEN value END AS value
FROM current_bars
UNPIVOT INCLUDE NULLS (value FOR measure IN (high, low, open, close, volume, adj_close))
