-- uses: ma_crossover, dual_ma_crossover, ema_crossover, mean_reversion
SELECT 'mac' AS strategy, * FROM ma_crossover
UNION ALL BY NAME SELECT 'dmac' AS strategy, * FROM dual_ma_crossover
UNION ALL BY NAME SELECT 'emac' AS strategy, * FROM ema_crossover
UNION ALL BY NAME SELECT 'mr' AS strategy, * FROM mean_reversion
