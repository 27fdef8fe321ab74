WITH priced AS (
    SELECT symbol, date, price::DOUBLE AS price, greatest(total_volume, 0)::DOUBLE AS traded
    FROM price_history WHERE price > 0
)
SELECT symbol, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS day_count,
       arg_min(price, date) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, date) AS close_price, sum(traded) AS volume,
       sum(price * traded) / nullif(sum(traded), 0) AS weighted_price
FROM priced GROUP BY ALL
