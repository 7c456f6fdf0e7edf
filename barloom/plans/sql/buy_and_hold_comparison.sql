-- uses: portfolio_ledger, date_bounds
SELECT symbol, strategy, arg_max(total, ts) AS final_value,
       final_value - arg_min(holdings, ts) AS paid_value,
       100000 + 1000 * (last_price - first_price) AS hold_value,
       round(paid_value - hold_value, 4) AS excess, excess > 0 AS beats_hold
FROM portfolio_ledger JOIN date_bounds USING (symbol)
GROUP BY symbol, strategy, first_price, last_price
