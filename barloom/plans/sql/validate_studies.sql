-- uses: study_prices
WITH checked AS (
  SELECT study_id, n,
         CASE WHEN (start_date <= end_date) IS NOT TRUE THEN 'dates'
              WHEN (measure IN ('high', 'low', 'open', 'close', 'volume', 'adj_close')) IS NOT TRUE
              THEN 'measure'
              WHEN long_window IS NULL OR long_window < 1 OR short_window < 1 THEN 'window'
              WHEN isfinite(capital) IS NOT TRUE OR order_size IS NULL THEN 'money'
              WHEN n IS NULL THEN 'no_bars' END AS reason
  FROM studies
  LEFT JOIN (SELECT study_id, count(*) AS n FROM study_prices GROUP BY study_id) USING (study_id)
)
SELECT study_id, reason IS NULL AS accepted, reason, CASE WHEN accepted THEN n END AS series_rows
FROM checked
