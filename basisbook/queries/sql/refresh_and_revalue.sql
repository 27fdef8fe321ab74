-- Each load takes the name of the table that it writes, so that the next one reads its result.
WITH coin_list AS $load_catalog,
     user_coins AS $save_symbol_mappings,
     market_snapshot AS $load_market_snapshot,
     price_history AS $load_price_history
SELECT account_id, date, count(*) AS positions, sum(value) AS value, sum(cost_basis) AS cost_basis
FROM $daily_portfolio GROUP BY account_id, date
