SELECT h.symbol, h.date, h.price::DOUBLE AS price, median(n.price::DOUBLE) AS median_price,
       count(*)::INT AS neighbours, h.price::DOUBLE / median_price AS ratio
FROM price_history h
JOIN price_history n ON n.symbol = h.symbol AND abs(n.date - h.date) BETWEEN 1 AND 3
WHERE h.price > 0 AND n.price > 0
GROUP BY h.symbol, h.date, h.price
HAVING neighbours >= 3 AND round(greatest(ratio, 1 / ratio), 13) > 3
