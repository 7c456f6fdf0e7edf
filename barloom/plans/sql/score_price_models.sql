-- uses: network_outputs
SELECT symbol, ts, label AS actual, predicted
FROM network_outputs
WHERE split = 'predict' AND label IS NOT NULL
