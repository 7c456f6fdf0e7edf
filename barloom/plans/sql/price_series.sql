-- uses: price_column
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS row_no FROM price_column
