-- Catalogue and market responses; elements is null for an unusable one.
SELECT feed, response_id, fetched_at, http_status,
       CASE WHEN http_status = 200 AND json_valid(payload)
            THEN from_json(payload, '["JSON"]') END AS elements
FROM (SELECT 'catalog' AS feed, * FROM catalog_responses
      UNION ALL SELECT 'market', * FROM market_responses)
