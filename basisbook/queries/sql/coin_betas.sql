WITH returns AS (
    SELECT symbol, g.growth - 1 AS own, m.growth - 1 AS market
    FROM $price_growth g JOIN $market_index m USING (date)
)
SELECT symbol, count(*) AS day_count,
       if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
       avg(own) - beta * avg(market) AS alpha,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market) ** 2, NULL)
           AS r_squared
FROM returns GROUP BY symbol HAVING day_count >= 30
