WITH typed AS (SELECT *, lower(trim(type)) AS kind, received_cost_basis AS dollars FROM ledger)
SELECT account_id, year(date)::INT AS tax_year, count(*) AS transactions,
       count(*) FILTER (type IS NULL) AS untyped,
       coalesce(sum(dollars) FILTER (kind = 'reward'), 0)::DOUBLE AS reward_income,
       coalesce(sum(dollars) FILTER (kind = 'interest'), 0)::DOUBLE AS interest_income,
       coalesce(sum(dollars) FILTER (kind = 'airdrop'), 0)::DOUBLE AS airdrop_income,
       coalesce(sum(fee_cost_basis), 0)::DOUBLE AS fees,
       sum(coalesce(realized_return, 0) + coalesce(fee_realized_return, 0))::DOUBLE AS reported_gain
FROM typed GROUP BY ALL
