-- uses: yearly_performance
WITH years AS (
  SELECT *, round(lag(end_value) OVER account, 6) AS start_value,
         list_position(['mac', 'dmac', 'emac', 'mr', 'pt'], strategy) AS ordinal
  FROM yearly_performance
  WINDOW account AS (PARTITION BY symbol, strategy ORDER BY calendar_year)
)
SELECT symbol, calendar_year,
       first(strategy ORDER BY start_value DESC, ordinal) AS chosen,
       first(profit ORDER BY start_value DESC, ordinal) AS chosen_profit,
       first(strategy ORDER BY round(profit, 6) DESC, ordinal) AS best,
       first(profit ORDER BY round(profit, 6) DESC, ordinal) AS best_profit
FROM years
WHERE start_value IS NOT NULL
GROUP BY symbol, calendar_year
