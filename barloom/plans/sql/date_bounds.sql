-- uses: price_column
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(price, ts) AS first_price, arg_max(price, ts) AS last_price, count(*) AS n
FROM price_column
GROUP BY symbol
