-- uses: supplied_ledger
SELECT symbol, strategy, ts, price, traded, cash FROM supplied_ledger
