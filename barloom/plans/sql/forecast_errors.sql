-- uses: network_outputs
SELECT symbol, split, count(*) AS n, avg(predicted - label) AS bias,
       avg(abs(predicted - label)) AS mae, avg(pow(predicted - label, 2)) AS mse,
       avg(pow(adj_close - label, 2)) AS naive_mse
FROM network_outputs
WHERE label IS NOT NULL
GROUP BY symbol, split
