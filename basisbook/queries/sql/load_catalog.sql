SELECT id, symbol, name FROM $feed_records
WHERE feed = 'catalog' AND id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
UNION ALL
SELECT id, symbol, name FROM coin_list
WHERE NOT EXISTS (FROM $array_responses WHERE feed = 'catalog' AND elements IS NOT NULL)
