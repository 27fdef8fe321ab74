-- The held positions that have a usable price on their day.
SELECT h.*, p.price, p.price::DOUBLE * h.quantity::DOUBLE AS value
FROM $held_days h JOIN $daily_prices p USING (symbol, date)
WHERE p.price > 0
