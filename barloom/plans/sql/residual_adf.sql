-- uses: residual_changes
-- Least squares by Gaussian elimination on the sums of products. Regressor 0 is the level,
-- regressor k the change k rows back, and `most + 1` is the change that is to be explained.
WITH RECURSIVE changes AS (
  SELECT *, (symbol, pair_symbol) AS pair, CAST(ceil(12 * pow(n / 100, 0.25)) AS BIGINT) AS most
  FROM residual_changes
), cells AS (
  SELECT pair, n, most, t, 0 AS i, level AS x FROM changes
  UNION ALL SELECT pair, n, most, t, most + 1, change FROM changes
  UNION ALL SELECT pair, n, most, t + k, k, change
  FROM (SELECT *, unnest(range(1, most + 1)) AS k FROM changes) WHERE t + k < n
), trial AS (
  SELECT a.pair, a.n, a.most, 0 AS done, a.i, b.i AS j, sum(a.x * b.x) AS s, s AS whole
  FROM cells a JOIN cells b ON a.pair = b.pair AND a.t = b.t
  WHERE a.t > a.most
  GROUP BY a.pair, a.n, a.most, a.i, b.i
  UNION ALL
  SELECT pair, n, most, done + 1, i, j,
         s - max(s) FILTER (j = done) OVER (PARTITION BY pair, i)
           * max(s) FILTER (i = done) OVER (PARTITION BY pair, j)
           / max(s) FILTER (i = done AND j = done AND s > 1e-13 * whole) OVER (PARTITION BY pair),
         whole
  FROM trial
  QUALIFY i > done AND j > done
), chosen AS (
  SELECT pair, first(done - 1 ORDER BY (n - 1 - most) * ln(s) + 2 * done, done) AS lags
  FROM trial
  WHERE done > 0 AND i = most + 1 AND j = i AND s > 1e-13 * whole
  GROUP BY pair, most
  HAVING count(*) = most + 1
), kept AS (
  -- For the refit, the lagged changes come first, then the level, then what is explained.
  SELECT pair, n, lags, t, x,
         CASE WHEN i = 0 THEN lags WHEN i > most THEN lags + 1 ELSE i - 1 END AS place
  FROM cells JOIN chosen USING (pair)
  WHERE t > lags AND (i <= lags OR i > most)
), refit AS (
  SELECT a.pair, a.n, a.lags, 0 AS done, a.place AS i, b.place AS j, sum(a.x * b.x) AS s
  FROM kept a JOIN kept b ON a.pair = b.pair AND a.t = b.t
  GROUP BY a.pair, a.n, a.lags, a.place, b.place
  UNION ALL
  SELECT pair, n, lags, done + 1, i, j,
         s - max(s) FILTER (j = done) OVER (PARTITION BY pair, i)
           * max(s) FILTER (i = done) OVER (PARTITION BY pair, j)
           / max(s) FILTER (i = done AND j = done) OVER (PARTITION BY pair)
  FROM refit
  WHERE done < lags
  QUALIFY i > done AND j > done
), tests AS (
  SELECT pair, lags, max(s) FILTER (i = lags AND j = lags) AS levels,
         max(s) FILTER (i < j) / levels AS gamma,
         max(s) FILTER (i > lags AND j > lags) - gamma * gamma * levels AS error,
         gamma / sqrt(error / (n - 2 - 2 * lags) / levels) AS tau
  FROM refit
  WHERE done = lags
  GROUP BY pair, n, lags
)
SELECT symbol, pair_symbol, n, CAST(lags AS INT) AS lags, tau
FROM pair_regression LEFT JOIN tests ON pair = (symbol, pair_symbol)
