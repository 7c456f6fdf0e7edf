-- uses: feature_table, network_units
WITH first_pass AS MATERIALIZED (
  SELECT symbol, ts, adj_close, label, split,
         [greatest(list_dot_product(unit, [high, low, open, close, adj_close, 1]), 0)
          FOR unit IN first_layer] || [1] AS hidden
  FROM feature_table JOIN network_units USING (symbol)
)
SELECT symbol, ts, adj_close, label, split,
       list_dot_product(
         output_unit, [greatest(list_dot_product(unit, hidden), 0) FOR unit IN second_layer] || [1]
       ) AS predicted
FROM first_pass JOIN network_units USING (symbol)
