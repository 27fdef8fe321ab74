WITH facts AS (
    SELECT u.symbol, u.id, c.symbol AS catalog_symbol,
           (SELECT count(*) FROM coin_list k WHERE k.symbol = u.symbol) AS candidates,
           (SELECT count(DISTINCT account_id) FROM ledger
            WHERE lower(received_currency) = u.symbol) AS accounts
    FROM user_coins u LEFT JOIN coin_list c ON c.id = u.id
)
SELECT *, CASE WHEN coalesce(id, '') = '' THEN 'no_id'
               WHEN catalog_symbol IS NULL THEN 'not_in_catalog'
               WHEN catalog_symbol <> symbol THEN 'symbol_differs'
               WHEN accounts = 0 THEN 'unused' END AS issue
FROM facts WHERE issue IS NOT NULL
