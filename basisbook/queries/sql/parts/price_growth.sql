-- Each usable price over that of the calendar day before.
SELECT h.symbol, h.date, h.price::DOUBLE / e.price::DOUBLE AS growth, e.market_cap AS weight
FROM price_history h JOIN price_history e ON e.symbol = h.symbol AND e.date = h.date - 1
WHERE h.price > 0 AND e.price > 0
