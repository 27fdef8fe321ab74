SELECT * EXCLUDE (response_id, position, fetched_at)
FROM $archive_market_quotes
WHERE id IN (SELECT id FROM $resolve_symbols) AND length(id) <= 50
  AND (length(symbol) > 10 OR length(name) > 100 OR length(image) > 255) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
ORDER BY market_cap DESC, id
LIMIT 250
