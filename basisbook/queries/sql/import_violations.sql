WITH screened AS (
    SELECT DISTINCT import_id, account_id, date,
           account_id IS NULL AS null_account_id, date IS NULL AS null_date,
           length(type) > 80 AS long_type,
           length(received_currency) > 80 AS long_received_currency,
           length(sent_currency) > 80 AS long_sent_currency,
           length(fee_currency) > 80 AS long_fee_currency,
           EXISTS (FROM ledger l WHERE l.account_id = i.account_id AND l.date = i.date)
               AS key_in_ledger,
           EXISTS (FROM ledger_imports o WHERE o.account_id = i.account_id AND o.date = i.date
                   AND o.import_id <> i.import_id) AS key_repeated,
           count(*) OVER (PARTITION BY import_id) > 1 AS redelivered
    FROM ledger_imports i
)
SELECT import_id, rule, account_id, date
FROM (UNPIVOT screened ON COLUMNS(* EXCLUDE (import_id, account_id, date))
      INTO NAME rule VALUE broken)
WHERE broken
