-- uses: backtest_report
WITH report AS (
  SELECT *, list_position(['mac', 'dmac', 'emac', 'mr', 'pt'], strategy) AS ordinal
  FROM backtest_report
)
SELECT * EXCLUDE (ordinal),
       row_number() OVER (PARTITION BY symbol ORDER BY round(final_value, 6) DESC, ordinal) = 1
         AS best_by_value,
       row_number() OVER (PARTITION BY symbol ORDER BY round(sharpe, 6) DESC NULLS LAST, ordinal)
         = 1 AND sharpe IS NOT NULL AS best_by_sharpe
FROM report
