-- The received and sent sides of each transaction; sign is -1 for what was sent.
SELECT *, 1 AS sign, received_currency AS coin,
       coalesce(received_quantity, 0) AS quantity, coalesce(received_cost_basis, 0) AS cost_basis
FROM ledger WHERE received_currency IS NOT NULL
UNION ALL
SELECT *, -1, sent_currency, -coalesce(sent_quantity, 0), -coalesce(sent_cost_basis, 0)
FROM ledger WHERE sent_currency IS NOT NULL
