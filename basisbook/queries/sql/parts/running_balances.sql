-- Each position's balance after each of its transactions.
SELECT account_id, coin, date,
       sum(sum(l.quantity)) OVER w AS quantity, sum(sum(l.cost_basis)) OVER w AS cost_basis,
       row_number() OVER w AS step, lead(date) OVER w AS next_date
FROM $legs l
GROUP BY account_id, coin, date
WINDOW w AS (PARTITION BY account_id, coin ORDER BY date)
