SELECT account_id, coin, quantity::DOUBLE AS quantity,
       current_price::DOUBLE * quantity::DOUBLE AS value, cost_basis::DOUBLE AS cost_basis
FROM $held_now JOIN $leading_coins USING (symbol)
WHERE current_price > 0
