WITH sides AS (
    SELECT account_id, date, 'received' AS leg, received_currency AS coin,
           received_quantity::DOUBLE AS quantity FROM ledger
    UNION ALL SELECT account_id, date, 'sent', sent_currency, sent_quantity FROM ledger
    UNION ALL SELECT account_id, date, 'fee', fee_currency, fee_amount FROM ledger
)
SELECT s.*, price::DOUBLE AS price, coalesce(price::DOUBLE * quantity, 0) AS value
FROM sides s LEFT JOIN $daily_prices p ON p.symbol = lower(coin) AND p.date = s.date::DATE
WHERE coin IS NOT NULL
