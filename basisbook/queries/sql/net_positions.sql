SELECT account_id, coin,
       coalesce(sum(l.quantity) FILTER (sign = 1), 0)::DOUBLE AS received_quantity,
       coalesce(sum(l.cost_basis) FILTER (sign = 1), 0)::DOUBLE AS received_cost_basis,
       coalesce(-sum(l.quantity) FILTER (sign = -1), 0)::DOUBLE AS sent_quantity,
       coalesce(-sum(l.cost_basis) FILTER (sign = -1), 0)::DOUBLE AS sent_cost_basis,
       sum(l.quantity)::DOUBLE AS quantity, sum(l.cost_basis)::DOUBLE AS cost_basis,
       sum(l.quantity) > 0 AND sum(l.cost_basis) > 1 AS held
FROM $legs l GROUP BY account_id, coin
