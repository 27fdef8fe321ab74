SELECT account_id, date, u.id, quoted_at, price, price * received_quantity::DOUBLE AS value
FROM ledger
JOIN user_coins u ON u.symbol = lower(received_currency)
JOIN $quotes q ON q.id = u.id AND quoted_at BETWEEN date - INTERVAL 1 HOUR AND date
WHERE received_quantity > 0
QUALIFY quoted_at = max(quoted_at) OVER (PARTITION BY account_id, date)
