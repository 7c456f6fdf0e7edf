-- uses: rolling_zscore
SELECT symbol, measure, ts, value, avg FROM rolling_zscore
