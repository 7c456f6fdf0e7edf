-- uses: residual_changes
WITH slopes AS (
  SELECT symbol, pair_symbol, sum(level * change) / sum(level * level) AS gamma
  FROM residual_changes
  GROUP BY symbol, pair_symbol
), tests AS (
  SELECT symbol, pair_symbol, gamma, sum(pow(change - gamma * level, 2)) AS error,
         gamma / sqrt(error / (n - 2) / sum(level * level)) AS tau
  FROM residual_changes JOIN slopes USING (symbol, pair_symbol)
  GROUP BY symbol, pair_symbol, n, gamma
  HAVING error > 0
)
SELECT symbol, pair_symbol, n, gamma, tau,
       coalesce((n > 20 AND r_squared >= 0.99999851) OR tau <= -3.335786, false) AS cointegrated
FROM pair_regression LEFT JOIN tests USING (symbol, pair_symbol)
