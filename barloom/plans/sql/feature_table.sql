-- uses: current_bars
WITH numbered AS (
  SELECT *, lag(adj_close) OVER series AS lagged, row_number() OVER series - 1 AS i,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM current_bars
  WHERE isfinite(high) AND isfinite(low) AND isfinite(open) AND isfinite(close)
    AND isfinite(adj_close)
  WINDOW series AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts, high, low, open, close, adj_close,
       coalesce(lagged, min(lagged) OVER (PARTITION BY symbol)) AS label,
       CASE WHEN i < floor(5e-1 * n) THEN 'train'
            WHEN i < floor((5e-1 + 2e-1) * n) THEN 'validation'
            ELSE 'predict' END AS split
FROM numbered
