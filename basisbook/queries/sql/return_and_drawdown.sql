WITH levels AS (
    SELECT *, product(factor) OVER (PARTITION BY account_id ORDER BY date) AS level
    FROM $daily_factors
), peaks AS (
    SELECT *, greatest(max(level) OVER (PARTITION BY account_id ORDER BY date), 1) AS peak
    FROM levels
)
SELECT account_id, count(*) AS return_days, product(factor) - 1 AS total_return,
       stddev_samp(factor) AS volatility, max(1 - level / peak) AS max_drawdown
FROM peaks GROUP BY account_id
