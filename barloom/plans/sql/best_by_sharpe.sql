-- uses: compare_strategies
SELECT symbol, strategy, final_value, sharpe FROM compare_strategies WHERE best_by_sharpe
