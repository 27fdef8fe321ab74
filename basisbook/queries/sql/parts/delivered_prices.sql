-- The last delivered point of each mapped symbol and day.
SELECT symbol, date, price, market_cap, total_volume, response_id
FROM $flatten_chart_points p
JOIN chart_responses r USING (response_id, id)
JOIN user_coins USING (id)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date
                           ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
