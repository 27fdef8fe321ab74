-- How much the holdings of the day before grew on each day.
SELECT account_id, p.date, sum(h.quantity::DOUBLE * p.price::DOUBLE) / sum(h.value) AS factor
FROM $priced_days h JOIN $daily_prices p ON p.symbol = h.symbol AND p.date = h.date + 1
WHERE p.price > 0 AND p.date <= DATE '2025-06-30'
GROUP BY ALL
