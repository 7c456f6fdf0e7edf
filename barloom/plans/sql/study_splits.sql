-- uses: feature_table
WITH numbered AS (
  SELECT study_id, ts, train_share, test_share,
         row_number() OVER (PARTITION BY study_id ORDER BY ts) - 1 AS i,
         count(*) OVER (PARTITION BY study_id) AS n
  FROM studies JOIN feature_table USING (symbol)
  WHERE CAST(ts AS DATE) BETWEEN start_date AND end_date
    AND isfinite(train_share) AND train_share >= 0 AND isfinite(test_share) AND test_share >= 0
)
SELECT study_id,
       CASE WHEN i < floor(train_share * n) THEN 'train'
            WHEN i < floor((train_share + test_share) * n) THEN 'validation'
            ELSE 'predict' END AS split,
       count(*) AS split_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM numbered
GROUP BY study_id, split
