-- The held positions at each cutoff, summed anew from the whole ledger for every day.
SELECT account_id, cutoff::DATE AS date, coin, lower(coin) AS symbol,
       sum(l.quantity) AS quantity, sum(l.cost_basis) AS cost_basis
FROM $legs l JOIN $cutoffs c ON l.date <= c.cutoff
GROUP BY account_id, cutoff, coin
HAVING sum(l.quantity) > 0 AND sum(l.cost_basis) > 1
