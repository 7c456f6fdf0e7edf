SELECT * FROM bars
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetch_id DESC) = 1
