WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS holders
    FROM (SELECT DISTINCT account_id, symbol FROM $held_now)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS holders_both,
       a.holders AS holders_a, b.holders AS holders_b,
       count(*) * (SELECT count(DISTINCT account_id) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.account_id = b.account_id AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.holders, b.holders HAVING count(*) > 1
