WITH once AS (
    SELECT *, count(*) AS deliveries,
           account_id IS NOT NULL AND date IS NOT NULL
           AND greatest(length(type), length(received_currency), length(sent_currency),
                        length(fee_currency), 0) <= 80 AS valid
    FROM ledger_imports GROUP BY ALL
)
SELECT import_id, i.account_id, i.date, deliveries,
       CASE WHEN NOT valid THEN 'invalid'
            WHEN l.date IS NOT NULL THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY i.account_id, i.date, valid
                                    ORDER BY arrived_at, import_id) = 1 THEN 'added'
            ELSE 'duplicate' END AS outcome
FROM once i LEFT JOIN ledger l ON l.account_id = i.account_id AND l.date = i.date
