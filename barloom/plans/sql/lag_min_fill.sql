-- uses: price_column
SELECT symbol, ts, price, coalesce(before, min(before) OVER (PARTITION BY symbol)) AS lagged
FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY ts) AS before FROM price_column)
