WITH versions AS (
  SELECT symbol, ts, high, low, open, close, volume, adj_close, fetch_id, true AS was_stored
  FROM bars
  UNION ALL
  SELECT symbol, ts, high, low, open, close, volume, adj_close, fetch_id, false
  FROM bar_feed
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
)
SELECT * EXCLUDE (was_stored),
       CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER (PARTITION BY symbol, ts) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetch_id DESC, was_stored DESC) = 1
