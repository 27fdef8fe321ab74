SELECT symbol, date, count(DISTINCT account_id) AS holders, sum(quantity)::DOUBLE AS quantity,
       sum(p.value) AS value, sum(cost_basis)::DOUBLE AS cost_basis,
       sum(p.value) / sum(sum(p.value)) OVER (PARTITION BY date) AS value_share
FROM $priced_days p GROUP BY symbol, date
