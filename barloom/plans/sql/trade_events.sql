-- uses: portfolio_ledger
SELECT symbol, strategy, ts, if(position = 1, 'buy', 'sell') AS side, price, avg, total
FROM strategy_panel JOIN portfolio_ledger USING (symbol, strategy, ts, price, position)
WHERE position IN (1, -1)
