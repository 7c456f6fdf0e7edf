-- uses: network_units
WITH messages AS (
  SELECT DISTINCT * FROM bar_feed
  WHERE isfinite(high) AND isfinite(low) AND isfinite(open) AND isfinite(close)
    AND isfinite(adj_close) AND ts IS NOT NULL
), first_pass AS MATERIALIZED (
  SELECT fetch_id, symbol, ts, adj_close,
         [greatest(list_dot_product(unit, [high, low, open, close, adj_close, 1]), 0)
          FOR unit IN first_layer] || [1] AS hidden
  FROM messages JOIN network_units USING (symbol)
)
SELECT fetch_id, symbol, ts, adj_close,
       list_dot_product(
         output_unit, [greatest(list_dot_product(unit, hidden), 0) FOR unit IN second_layer] || [1]
       ) AS predicted
FROM first_pass JOIN network_units USING (symbol)
