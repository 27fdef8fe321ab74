SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY c.id)::INT AS option_number,
       c.id, c.name, c.id IS NOT DISTINCT FROM r.id AS picked
FROM $resolve_symbols r JOIN coin_list c USING (symbol)
WHERE status IN ('chosen', 'ambiguous')
