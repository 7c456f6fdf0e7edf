-- uses: candidate_pairs, date_bounds
WITH legs AS (
  SELECT c.symbol, c.pair_symbol, partner.ts, partner.price AS partner_price
  FROM candidate_pairs c
  JOIN date_bounds own ON own.symbol = c.symbol
  JOIN price_column partner
    ON partner.symbol = c.pair_symbol AND partner.ts BETWEEN own.first_ts AND own.last_ts
)
SELECT symbol, pair_symbol, first_ts, last_ts, n AS primary_rows,
       count(partner_price) AS partner_rows,
       min(ts) AS partner_first_ts, max(ts) AS partner_last_ts, avg(partner_price) AS partner_mean,
       count(price) AS common_rows, n = common_rows AND partner_rows = common_rows AS aligned
FROM candidate_pairs
JOIN date_bounds USING (symbol)
LEFT JOIN legs USING (symbol, pair_symbol)
LEFT JOIN price_column USING (symbol, ts)
GROUP BY symbol, pair_symbol, first_ts, last_ts, n
