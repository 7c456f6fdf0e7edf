-- uses: pair_spread
WITH lines AS (
  SELECT symbol, pair_symbol, count(*) AS n,
         regr_slope(price, partner_price) AS slope,
         regr_intercept(price, partner_price) AS intercept,
         regr_r2(price, partner_price) AS r_squared,
         max(price) - min(price) > 1e-9 AND max(partner_price) - min(partner_price) > 1e-9 AS varies
  FROM pair_spread
  WHERE partner_price IS NOT NULL
  GROUP BY symbol, pair_symbol
)
SELECT symbol, pair_symbol, coalesce(n, 0) AS n, CASE WHEN varies THEN slope END AS slope,
       CASE WHEN varies THEN intercept END AS intercept,
       CASE WHEN varies THEN r_squared END AS r_squared
FROM candidate_pairs LEFT JOIN lines USING (symbol, pair_symbol)
