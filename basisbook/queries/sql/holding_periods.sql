SELECT account_id, coin, min(date) AS opened_at, last(next_date ORDER BY date) AS closed_at,
       count(*) AS transactions, max(quantity)::DOUBLE AS peak_quantity
FROM (SELECT *, step - row_number() OVER (PARTITION BY account_id, coin ORDER BY date) AS run
      FROM $running_balances WHERE quantity > 0 AND cost_basis > 1)
GROUP BY account_id, coin, run
