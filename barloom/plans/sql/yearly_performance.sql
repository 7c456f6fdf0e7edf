-- uses: one_symbol_ledger
SELECT symbol, strategy, CAST(year(ts) AS INT) AS calendar_year, count(*) AS n,
       arg_max(total, ts) AS end_value,
       end_value - arg_min(coalesce(total_before, 100000), ts) AS profit,
       count(*) FILTER (traded <> 0) AS trades,
       CASE WHEN stddev_samp(returns) > 1e-12
            THEN sqrt(252) * avg(returns) / stddev_samp(returns) END AS sharpe
FROM one_symbol_ledger
GROUP BY symbol, strategy, calendar_year
