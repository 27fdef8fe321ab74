WITH priced AS (
    SELECT symbol, date, price::DOUBLE AS price, ln(growth) AS log_return,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS step
    FROM price_history LEFT JOIN $price_growth USING (symbol, date) WHERE price > 0
)
SELECT h.symbol, h.date,
       avg(e.price) FILTER (h.date - e.date < 7) AS mean_7d,
       avg(e.price) FILTER (h.date - e.date < 30) AS mean_30d,
       avg(e.price) FILTER (h.date - e.date < 200) AS mean_200d,
       sum(e.price * if(e.step = 1, 1, 2 / 31) * pow(29 / 31, h.step - e.step)) AS ema_30,
       stddev_samp(e.log_return) FILTER (h.date - e.date < 30) AS volatility_30d
FROM priced h JOIN priced e ON e.symbol = h.symbol AND e.date <= h.date
GROUP BY h.symbol, h.date
