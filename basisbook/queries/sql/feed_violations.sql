WITH screened AS (
    SELECT feed, response_id, position, id IS NULL AS null_id,
           id IS NOT NULL AND position > min(position) OVER (PARTITION BY feed, response_id, id)
               AS repeated_id,
           feed = 'catalog' AND symbol IS NULL AS null_symbol,
           feed = 'catalog' AND name IS NULL AS null_name,
           feed = 'market' AND length(id) > 50 AS long_id,
           feed = 'market' AND length(symbol) > 10 AS long_symbol,
           feed = 'market' AND length(name) > 100 AS long_name,
           feed = 'market' AND length(image) > 255 AS long_image
    FROM $feed_records
)
SELECT feed, response_id, position, rule
FROM (UNPIVOT screened ON COLUMNS(* EXCLUDE (feed, response_id, position))
      INTO NAME rule VALUE broken)
WHERE broken
UNION ALL
SELECT feed, response_id, 0, if(http_status = 200, 'bad_payload', 'bad_status')
FROM $array_responses WHERE elements IS NULL
