-- uses: strategy_panel
WITH steps AS (
  SELECT symbol, strategy, ts, CAST(signal AS DOUBLE) AS signal,
         lead(price) OVER (PARTITION BY symbol, strategy ORDER BY ts) - price AS change
  FROM strategy_panel
  QUALIFY change IS NOT NULL
), series AS (
  SELECT symbol, strategy, count(*) AS shifts, sum(abs(change)) AS movement,
         list(signal ORDER BY ts) AS signals, list(change ORDER BY ts) AS changes
  FROM steps
  GROUP BY symbol, strategy
), shifted AS (
  SELECT symbol, strategy, shifts, movement, shift,
         1000 * list_dot_product(signals[shift + 1:] || signals[:shift], changes) AS earned
  FROM (SELECT *, unnest(range(shifts)) AS shift FROM series)
), excesses AS (
  SELECT *, avg(earned) OVER own AS chance_profit, arg_min(earned, shift) OVER own AS profit,
         earned - chance_profit AS excess, profit - chance_profit - 1e-6 * movement AS mark
  FROM shifted
  WINDOW own AS (PARTITION BY symbol, strategy)
), rivals AS (
  SELECT *, max(excess) OVER (PARTITION BY symbol, shift) AS best FROM excesses
)
SELECT symbol, strategy, shifts, profit, chance_profit,
       avg(CAST(excess >= mark AS INT)) AS p_value,
       avg(CAST(best >= mark AS INT)) AS adjusted_p_value
FROM rivals
GROUP BY ALL
