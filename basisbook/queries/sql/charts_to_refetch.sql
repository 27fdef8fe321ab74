WITH today AS (
    SELECT id, count(*) AS attempts, count(*) FILTER (http_status = 429) AS throttled,
           count(chart) AS usable,
           last(CASE http_status WHEN 429 THEN 'throttled' WHEN 200 THEN 'bad_payload'
                                 ELSE 'failed' END ORDER BY fetched_at, response_id) AS reason
    FROM $chart_responses_checked WHERE fetched_at::DATE = DATE '2025-06-30' GROUP BY id
)
SELECT symbol, id, coalesce(attempts, 0) AS attempts, coalesce(throttled, 0) AS throttled,
       coalesce(reason, 'not_requested') AS reason,
       (SELECT max(date) FROM price_history h WHERE h.symbol = u.symbol) AS last_stored_date
FROM user_coins u LEFT JOIN today USING (id)
WHERE id IS NOT NULL AND coalesce(usable, 0) = 0
