-- uses: priced_quotes, candidate_pairs
SELECT own.fetch_id, partner.fetch_id AS pair_fetch_id, c.symbol, c.pair_symbol, own.ts,
       partner.price - own.price AS spread
FROM candidate_pairs c
JOIN priced_quotes own ON own.symbol = c.symbol
JOIN priced_quotes partner ON partner.symbol = c.pair_symbol AND partner.ts = own.ts
