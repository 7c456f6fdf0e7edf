-- uses: compare_strategies
WITH entries AS (
  SELECT 'sector' AS scope, coalesce(sector, 'unknown') AS sector, report.*
  FROM compare_strategies report LEFT JOIN listings USING (symbol)
  UNION ALL
  SELECT 'all', 'all', * FROM compare_strategies
)
SELECT scope, sector, strategy, count(*) AS symbols,
       count(*) FILTER (best_by_value) AS value_wins,
       count(*) FILTER (best_by_sharpe) AS sharpe_wins,
       median(final_value) AS median_final_value, avg(sharpe) AS mean_sharpe
FROM entries
GROUP BY scope, sector, strategy
