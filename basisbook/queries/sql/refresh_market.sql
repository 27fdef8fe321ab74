-- Each load takes the name of the table that it writes, so that the next one reads its result.
WITH coin_list AS $load_catalog,
     user_coins AS $save_symbol_mappings,
     market_snapshot AS $load_market_snapshot,
     price_history AS $load_price_history
SELECT u.symbol, u.id, c.name, m.current_price, count(h.date) AS history_days,
       min(h.date) AS first_date, max(h.date) AS last_date,
       last(h.price ORDER BY h.date) AS last_price
FROM user_coins u
LEFT JOIN coin_list c ON c.id = u.id
LEFT JOIN market_snapshot m ON m.id = u.id
LEFT JOIN price_history h ON h.symbol = u.symbol
GROUP BY ALL
