-- uses: one_symbol_ledger
SELECT symbol, strategy,
       arg_max(total, ts) AS final_value, max(total) AS max_value, min(total) AS min_value
FROM one_symbol_ledger
GROUP BY symbol, strategy
