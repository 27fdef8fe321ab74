SELECT account_id, coin,
       CASE WHEN p.symbol IS NULL THEN 'no_row' WHEN price IS NULL THEN 'null_price'
            ELSE 'not_positive' END AS reason,
       count(*) AS day_count, min(h.date) AS first_date, max(h.date) AS last_date,
       max(cost_basis)::DOUBLE AS max_cost_basis
FROM $held_days h LEFT JOIN $daily_prices p ON p.symbol = h.symbol AND p.date = h.date
WHERE (price > 0) IS NOT TRUE
GROUP BY ALL
