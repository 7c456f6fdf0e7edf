-- uses: supplied_ledger
SELECT symbol, strategy, ts, price, signal, shares, holdings FROM supplied_ledger
