WITH scenarios AS (
    SELECT *, lower(coin) AS symbol, DATE '2025-06-29' - unnest(range(365))::INT AS date
    FROM $portfolio_as_of
), worst AS (
    SELECT account_id, sum(value) AS worth, sum(value * coalesce(growth - 1, 0)) AS result
    FROM scenarios LEFT JOIN $price_growth USING (symbol, date)
    GROUP BY account_id, date
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY result) <= 19
)
SELECT account_id, max(worth) AS value, -max(result) AS value_at_risk,
       -avg(result) AS expected_shortfall
FROM worst GROUP BY account_id
