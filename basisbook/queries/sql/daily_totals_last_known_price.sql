SELECT account_id, h.date, count(*) AS positions,
       count(*) FILTER (p.date < h.date) AS stale_positions,
       max(h.date - p.date)::INT AS oldest_price_days,
       sum(price::DOUBLE * quantity::DOUBLE) AS value, sum(cost_basis)::DOUBLE AS cost_basis
FROM $held_days h
ASOF JOIN (FROM $daily_prices WHERE price > 0) p ON p.symbol = h.symbol AND p.date <= h.date
GROUP BY account_id, h.date
