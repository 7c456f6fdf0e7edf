-- uses: portfolio_ledger
SELECT symbol, strategy,
       arg_max(total, ts) AS final_value, max(total) AS max_value, min(total) AS min_value,
       CASE WHEN stddev_samp(returns) > 1e-12
            THEN sqrt(252) * avg(returns) / stddev_samp(returns) END AS sharpe
FROM portfolio_ledger
GROUP BY symbol, strategy
