-- uses: one_symbol_ledger
SELECT symbol, strategy, avg(returns) AS mean_return, stddev_samp(returns) AS std_return,
       CASE WHEN std_return > 1e-12 THEN sqrt(252) * mean_return / std_return END AS sharpe
FROM one_symbol_ledger
GROUP BY symbol, strategy
