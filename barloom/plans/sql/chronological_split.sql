-- uses: feature_table
SELECT symbol, split, count(*) AS split_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM feature_table
GROUP BY symbol, split
