SELECT account_id, date, sum(value) AS value, sum(cost_basis) AS cost_basis
FROM $daily_portfolio GROUP BY account_id, date
