-- uses: priced_quotes
SELECT symbol, count(*) AS n, avg(price) AS mean, stddev_samp(price) AS std,
       min(price) AS min, max(price) AS max,
       max(ts) AS last_ts, last(price ORDER BY ts, fetch_id) AS last_price
FROM priced_quotes
GROUP BY symbol
