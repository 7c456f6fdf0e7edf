-- uses: backtest_report, date_bounds
SELECT strategy,
       CAST(row_number() OVER (PARTITION BY strategy ORDER BY round(sharpe, 6) DESC, symbol) AS INT)
         AS place,
       symbol, sharpe, final_value, n
FROM backtest_report JOIN date_bounds USING (symbol)
WHERE sharpe IS NOT NULL
QUALIFY place <= 10
