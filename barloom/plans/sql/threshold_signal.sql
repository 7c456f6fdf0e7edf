-- uses: rolling_zscore
SELECT symbol, measure, ts, z_score, CASE WHEN z_score >= 0.999999999 THEN 1 ELSE 0 END AS signal
FROM rolling_zscore
