SELECT account_id, l.date, symbol, received_cost_basis::DOUBLE AS cost_basis,
       price::DOUBLE * received_quantity::DOUBLE AS market_value, cost_basis / market_value AS ratio
FROM ledger l JOIN price_history h ON h.symbol = lower(received_currency) AND h.date = l.date::DATE
WHERE received_quantity > 0 AND received_cost_basis > 0 AND price > 0
  AND round(ratio, 13) NOT BETWEEN 0.5 AND 2
