-- uses: price_column
SELECT symbol, ts, price,
       price - lag(price) OVER series AS price_change,
       price / nullif(lag(price) OVER series, 0) - 1 AS returns
FROM price_column
WINDOW series AS (PARTITION BY symbol ORDER BY ts)
