WITH RECURSIVE matches AS (FROM $match_transfers WHERE to_account_id IS NOT NULL),
links AS (
    SELECT account_id, to_account_id AS partner FROM matches
    UNION SELECT to_account_id, account_id FROM matches
), reach AS (
    SELECT DISTINCT account_id, account_id AS reached FROM ledger
    UNION
    SELECT r.account_id, l.partner FROM reach r JOIN links l ON l.account_id = r.reached
)
SELECT account_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.account_id = reach.account_id) AS partners
FROM reach GROUP BY account_id
