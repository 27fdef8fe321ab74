WITH days AS (
    SELECT date, count(*) AS members,
           sum(weight::DOUBLE * g.growth) / sum(weight::DOUBLE) AS growth,
           first(symbol ORDER BY weight DESC, symbol) AS top_symbol,
           max(weight)::DOUBLE / sum(weight::DOUBLE) AS dominance
    FROM $price_growth g WHERE weight > 0 GROUP BY date
)
SELECT *, 100 * product(growth) OVER (ORDER BY date) AS index_level FROM days
