WITH pairs AS (
    SELECT h.symbol, h.date, h.price::DOUBLE AS price, e.date AS seen_on, e.price AS seen,
           h.date - e.date AS age, 100 * (h.price - e.price)::DOUBLE / e.price::DOUBLE AS change
    FROM price_history h JOIN price_history e ON e.symbol = h.symbol AND e.date <= h.date
    WHERE h.price > 0 AND e.price > 0
)
SELECT symbol, date, price,
       max(change) FILTER (age = 1) AS change_1d, max(change) FILTER (age = 7) AS change_7d,
       max(change) FILTER (age = 14) AS change_14d, max(change) FILTER (age = 30) AS change_30d,
       max(change) FILTER (age = 200) AS change_200d, max(change) FILTER (age = 365) AS change_1y,
       max(seen)::DOUBLE AS ath, arg_min(seen_on, (-seen, seen_on)) AS ath_date,
       min(seen)::DOUBLE AS atl, arg_min(seen_on, (seen, seen_on)) AS atl_date
FROM pairs GROUP BY symbol, date, price
