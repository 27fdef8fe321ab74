WITH returns AS (
    SELECT symbol, date, ln(growth) AS r
    FROM $price_growth SEMI JOIN $top_coins_by_market_cap USING (symbol)
    WHERE DATE '2025-06-29' - date BETWEEN 0 AND 364
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS day_count,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING day_count >= 30
