-- Today from the snapshot, every other day from history.
SELECT symbol, date, price FROM price_history WHERE date <> DATE '2025-06-30'
UNION ALL
SELECT symbol, DATE '2025-06-30', current_price FROM $leading_coins
