-- The elements of the usable catalogue and market responses.
SELECT *, record ->> 'id' AS id, record ->> 'symbol' AS symbol, record ->> 'name' AS name,
       record ->> 'image' AS image
FROM (SELECT feed, response_id, fetched_at, unnest(elements) AS record,
             generate_subscripts(elements, 1)::INT AS position
      FROM $array_responses)
