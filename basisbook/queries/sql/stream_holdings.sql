SELECT account_id, coin, sum(l.quantity)::DOUBLE AS quantity,
       sum(l.cost_basis)::DOUBLE AS cost_basis, count(*) AS legs, max(date) AS last_activity
FROM $legs l GROUP BY account_id, coin
HAVING sum(l.quantity) > 0 AND sum(l.cost_basis) > 1
