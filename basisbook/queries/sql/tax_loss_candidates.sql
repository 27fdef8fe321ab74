WITH ledger AS (FROM ledger WHERE date <= TIMESTAMP '2025-06-30 12:00:00')
SELECT account_id, date AS date_acquired, currency, quantity AS quantity_sold,
       TIMESTAMP '2025-06-30 12:00:00' AS date_sold, current_price::DOUBLE * quantity AS proceeds,
       cost_basis, proceeds - cost_basis AS loss
FROM $open_lots JOIN $leading_coins ON symbol = lower(currency)
WHERE current_price > 0 AND round(price / current_price::DOUBLE, 13) > 1
