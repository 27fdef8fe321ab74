SELECT account_id, count(symbol) AS symbol_count, count(nullif(id, '')) AS id_count,
       coalesce(string_agg(nullif(id, ''), ',' ORDER BY id), '') AS ids
FROM (SELECT DISTINCT account_id, lower(received_currency) AS symbol FROM ledger)
LEFT JOIN $resolve_symbols USING (symbol)
GROUP BY account_id
