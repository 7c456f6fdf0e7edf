-- uses: strategy_panel
SELECT symbol, strategy, ts, indicator, value
FROM strategy_panel
UNPIVOT (value FOR indicator IN (price, avg, lavg, stdev))
