-- uses: one_symbol_ledger
WITH spans AS (
  SELECT *, CAST(ts AS DATE) AS since,
         lead(since, 1, DATE '9999-12-31') OVER (PARTITION BY symbol, strategy ORDER BY ts) AS until
  FROM one_symbol_ledger
)
SELECT strategy, bar_date, count(*) AS accounts, count(*) FILTER (shares > 0) AS long_accounts,
       sum(total) AS total, sum(holdings) AS holdings, sum(total - 100000) AS profit
FROM spans
JOIN (SELECT DISTINCT since AS bar_date FROM spans) ON bar_date >= since AND bar_date < until
GROUP BY strategy, bar_date
