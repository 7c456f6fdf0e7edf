-- uses: candidate_pairs, price_column
SELECT c.symbol, c.pair_symbol, own.ts, own.price, partner.price AS partner_price,
       partner.price - own.price AS spread
FROM candidate_pairs c
JOIN price_column own ON own.symbol = c.symbol
LEFT JOIN price_column partner ON partner.symbol = c.pair_symbol AND partner.ts = own.ts
