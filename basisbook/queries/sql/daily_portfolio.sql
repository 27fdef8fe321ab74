SELECT account_id, date, coin, quantity::DOUBLE AS quantity, value, cost_basis::DOUBLE AS cost_basis
FROM $priced_days
