-- uses: pair_residuals
-- For each pair that can be tested: the residual before row t, and its change up to row t.
SELECT symbol, pair_symbol, n, row_number() OVER pair - 1 AS t,
       lag(residual) OVER pair AS level, residual - level AS change
FROM pair_residuals JOIN pair_regression USING (symbol, pair_symbol)
WHERE n > 20 AND r_squared < 0.99999851
WINDOW pair AS (PARTITION BY symbol, pair_symbol ORDER BY ts)
QUALIFY t > 0
