WITH moves AS (
    SELECT id, s.current_price::DOUBLE AS base_price, r.current_price AS price, r.last_updated,
           CASE WHEN round(price / base_price, 13) > 1.02 THEN 'up'
                WHEN round(price / base_price, 13) < 0.98 THEN 'down' END AS direction
    FROM $quote_records r JOIN market_snapshot s USING (id) WHERE s.current_price > 0
)
SELECT id, direction, base_price, min(last_updated) AS first_at, max(last_updated) AS last_at,
       if(direction = 'up', max(price), min(price)) AS extreme_price
FROM moves WHERE direction IS NOT NULL GROUP BY id, direction, base_price
