WITH delivered AS $delivered_prices
SELECT * FROM delivered
UNION ALL
SELECT symbol, date, price::DOUBLE, market_cap::DOUBLE, total_volume::DOUBLE, NULL
FROM price_history ANTI JOIN delivered USING (symbol, date)
