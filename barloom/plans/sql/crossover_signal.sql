-- uses: window_sweep
SELECT symbol, ts,
       CAST(actual - window_4015 > 1e-9 AS INT) AS above_4015,
       CAST(actual - window_1825 > 1e-9 AS INT) AS above_1825,
       CAST(actual - window_730 > 1e-9 AS INT) AS above_730,
       CAST(actual - window_180 > 1e-9 AS INT) AS above_180,
       CAST(actual - window_90 > 1e-9 AS INT) AS above_90
FROM window_sweep
