-- uses: price_series
SELECT now.symbol, now.ts, now.price,
       weighted_avg(past.price, pow(1 - 2 / 91, now.row_no - past.row_no)) AS ewm_90,
       weighted_avg(past.price, pow(1 - 2 / 181, now.row_no - past.row_no)) AS ewm_180,
       weighted_avg(past.price, pow(1 - 2 / 366, now.row_no - past.row_no)) AS ewm_365
FROM price_series now
JOIN price_series past ON past.symbol = now.symbol AND past.row_no <= now.row_no
GROUP BY now.symbol, now.ts, now.price
