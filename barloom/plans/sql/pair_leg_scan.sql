-- uses: candidate_pairs, date_bounds
SELECT DISTINCT pair_symbol, ts, price AS partner_price
FROM candidate_pairs
JOIN date_bounds USING (symbol)
JOIN price_column ON price_column.symbol = pair_symbol AND ts BETWEEN first_ts AND last_ts
