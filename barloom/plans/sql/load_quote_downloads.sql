-- uses: download_lines
SELECT symbol, CAST(fields[1] AS TIMESTAMP) AS ts,
       try_cast(fields[2] AS DOUBLE) AS high, try_cast(fields[3] AS DOUBLE) AS low,
       try_cast(fields[4] AS DOUBLE) AS open, try_cast(fields[5] AS DOUBLE) AS close,
       try_cast(fields[6] AS DOUBLE) AS volume, try_cast(fields[7] AS DOUBLE) AS adj_close,
       fetch_id
FROM download_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol, fields[1] ORDER BY fetch_id DESC, line_no DESC) = 1
