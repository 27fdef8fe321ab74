SELECT * FROM ledger
UNION ALL
SELECT DISTINCT * EXCLUDE (import_id, arrived_at) FROM ledger_imports
WHERE import_id IN (SELECT import_id FROM $stream_ledger_imports WHERE outcome = 'added')
