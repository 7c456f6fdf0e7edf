-- uses: mean_reversion
SELECT symbol, ts, price, stdev FROM mean_reversion
