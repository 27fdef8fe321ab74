WITH stored AS (
    -- By way of text, so that equal decimals give the same double as they do in JSON.
    SELECT symbol, date, COLUMNS(['price', 'market_cap', 'total_volume'])::VARCHAR::DOUBLE
    FROM price_history
)
SELECT symbol, date, s.price AS old_price, d.price AS new_price,
       s.price IS DISTINCT FROM d.price AS price_changed,
       s.market_cap IS DISTINCT FROM d.market_cap AS market_cap_changed,
       s.total_volume IS DISTINCT FROM d.total_volume AS total_volume_changed
FROM stored s JOIN $delivered_prices d USING (symbol, date)
WHERE price_changed OR market_cap_changed OR total_volume_changed
