-- uses: study_prices
SELECT study_id, window_size, ts, price AS actual, avg(price) OVER recent AS avg
FROM study_prices
JOIN (SELECT DISTINCT study_id, unnest(windows) AS window_size FROM studies) USING (study_id)
WHERE window_size >= 1
WINDOW recent AS (PARTITION BY study_id, window_size ORDER BY ts ROWS window_size - 1 PRECEDING)
