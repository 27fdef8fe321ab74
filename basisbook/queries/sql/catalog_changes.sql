WITH changes AS (
    SELECT id,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
                WHEN o.symbol <> n.symbol THEN 'symbol_changed'
                WHEN o.name <> n.name THEN 'renamed' END AS change_type,
           o.symbol AS old_symbol, n.symbol AS new_symbol, o.name AS old_name, n.name AS new_name
    FROM coin_list o FULL JOIN $load_catalog n USING (id)
)
SELECT *, (SELECT count(*) FROM user_coins u WHERE u.id = changes.id) AS mapped_symbols
FROM changes WHERE change_type IS NOT NULL
