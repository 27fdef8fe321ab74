SELECT lower(coin) AS symbol, l.date::DATE AS date, count(*) AS legs,
       coalesce(sum(quantity) FILTER (sign = 1), 0)::DOUBLE AS inflow,
       coalesce(-sum(quantity) FILTER (sign = -1), 0)::DOUBLE AS outflow,
       sum(quantity)::DOUBLE * max(price)::DOUBLE AS net_value
FROM $legs l
LEFT JOIN (FROM price_history WHERE price > 0) h ON h.symbol = lower(coin) AND h.date = l.date::DATE
GROUP BY lower(coin), l.date::DATE
