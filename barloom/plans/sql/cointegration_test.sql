-- uses: residual_adf
WITH scored AS (
  SELECT *, CASE WHEN tau <= -2.62 THEN 2.92 + 1.5012 * tau + 0.039796 * pow(tau, 2)
                 ELSE 2.1945 + 0.64695 * tau - 0.29198 * pow(tau, 2) - 0.042377 * pow(tau, 3)
            END AS g
  FROM pair_regression JOIN residual_adf USING (symbol, pair_symbol, n)
)
SELECT symbol, pair_symbol, n, slope, intercept, lags, tau,
       CASE WHEN (n > 20 AND r_squared >= 0.99999851) OR tau < -18.86 THEN 0
            WHEN tau > 0.92 THEN 1
            -- The normal probability below g, by its power series.
            ELSE 0.5 + g / sqrt(2 * pi()) * list_sum([
              exp(k * ln(2 * g * g) - g * g / 2 + lgamma(k + 1) - lgamma(2 * k + 2))
              FOR k IN range(300)
            ])
       END AS p_value,
       coalesce(p_value <= 0.05, false) AS cointegrated
FROM scored
