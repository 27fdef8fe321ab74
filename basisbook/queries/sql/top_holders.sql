WITH merged AS (SELECT symbol, account_id, sum(quantity) AS held FROM $held_now GROUP BY ALL)
SELECT symbol, row_number() OVER (w ORDER BY held DESC, account_id)::INT AS place, account_id,
       held::DOUBLE AS quantity, held::DOUBLE * current_price::DOUBLE AS value,
       count(*) OVER w AS holders, held::DOUBLE / (sum(held) OVER w)::DOUBLE AS share
FROM merged JOIN $leading_coins USING (symbol)
WHERE current_price > 0
WINDOW w AS (PARTITION BY symbol)
QUALIFY place <= 10
