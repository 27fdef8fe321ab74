SELECT s.account_id, s.date AS sent_at, lower(s.sent_currency) AS symbol,
       s.sent_quantity::DOUBLE AS quantity, r.account_id AS to_account_id, r.date AS received_at
FROM ledger s
LEFT JOIN (FROM ledger WHERE sent_currency IS NULL) r
       ON lower(r.received_currency) = lower(s.sent_currency)
      AND r.received_quantity = s.sent_quantity AND r.account_id <> s.account_id
      AND r.date BETWEEN s.date AND s.date + INTERVAL 1 HOUR
WHERE s.received_currency IS NULL AND s.sent_quantity > 0 AND lower(s.sent_currency) <> 'usd'
QUALIFY row_number() OVER (PARTITION BY s.account_id, s.date ORDER BY r.date, r.account_id) = 1
