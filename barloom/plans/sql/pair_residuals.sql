-- uses: pair_regression
SELECT symbol, pair_symbol, ts, price, partner_price,
       intercept + slope * partner_price AS fitted, price - fitted AS residual
FROM pair_spread JOIN pair_regression USING (symbol, pair_symbol)
WHERE slope IS NOT NULL AND partner_price IS NOT NULL
