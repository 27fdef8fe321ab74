SELECT id, date_trunc('hour', quoted_at) AS hour_start, count(*) AS quotes,
       arg_min(price, quoted_at) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, quoted_at) AS close_price
FROM $quotes GROUP BY ALL
