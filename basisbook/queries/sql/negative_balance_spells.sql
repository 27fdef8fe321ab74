SELECT account_id, coin, min(date) AS started_at, last(next_date ORDER BY date) AS recovered_at,
       count(*) AS transactions, min(quantity)::DOUBLE AS lowest_balance,
       first(date ORDER BY quantity, date) AS lowest_at
FROM (SELECT *, step - row_number() OVER (PARTITION BY account_id, coin ORDER BY date) AS run
      FROM $running_balances WHERE quantity < 0 AND lower(coin) <> 'usd')
GROUP BY account_id, coin, run
