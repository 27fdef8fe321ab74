-- The held positions at the reporting instant.
SELECT account_id, coin, lower(coin) AS symbol,
       sum(l.quantity) AS quantity, sum(l.cost_basis) AS cost_basis
FROM $legs l
WHERE date <= TIMESTAMP '2025-06-30 12:00:00'
GROUP BY account_id, coin
HAVING sum(l.quantity) > 0 AND sum(l.cost_basis) > 1
