WITH facts AS (
    SELECT s.symbol, u.symbol IS NOT NULL AS saved, u.id AS saved_id,
           (SELECT count(*) FROM coin_list c WHERE c.symbol = s.symbol) AS candidates,
           (SELECT min(id) FROM coin_list c WHERE c.symbol = s.symbol) AS only_id,
           (SELECT arg_min(id, choice_id) FROM coin_choices p JOIN coin_list USING (symbol, id)
            WHERE p.symbol = s.symbol) AS picked_id
    FROM (SELECT DISTINCT lower(received_currency) AS symbol FROM ledger) s
    LEFT JOIN user_coins u ON u.symbol = s.symbol
    WHERE s.symbol IS NOT NULL
)
SELECT symbol,
       CASE WHEN saved THEN saved_id WHEN candidates = 1 THEN only_id ELSE picked_id END AS id,
       CASE WHEN saved THEN 'cached' WHEN candidates = 0 THEN 'unknown'
            WHEN candidates = 1 THEN 'unique' WHEN picked_id IS NULL THEN 'ambiguous'
            ELSE 'chosen' END AS status,
       candidates
FROM facts
