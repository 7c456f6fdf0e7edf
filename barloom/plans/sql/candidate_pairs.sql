SELECT DISTINCT symbol, pair_symbol FROM pairs
