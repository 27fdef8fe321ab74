-- Each lot, and the covered part of each sent leg, as a stretch of all the units acquired.
WITH running AS (
    SELECT *, sum(quantity) OVER w AS balance,
           sum(greatest(quantity, 0)) OVER w AS acquired,
           sum(greatest(-quantity, 0)) OVER w AS asked
    FROM $legs
    WHERE received_currency IS DISTINCT FROM sent_currency AND lower(coin) <> 'usd'
      AND sign(quantity) = sign
    WINDOW w AS (PARTITION BY account_id, coin ORDER BY date)
), covered AS (
    SELECT *, asked + least(min(balance) OVER w, 0) AS taken
    FROM running
    WINDOW w AS (PARTITION BY account_id, coin ORDER BY date)
)
SELECT account_id, coin AS currency, date, sign = 1 AS is_lot, abs(quantity) AS quantity,
       sign = -1 AND received_currency IS NOT NULL AS is_sale,
       coalesce(received_cost_basis, 0)::DOUBLE / abs(quantity)::DOUBLE AS unit_dollars,
       if(sign = 1, acquired - covered.quantity, coalesce(lag(taken) OVER w, 0)) AS low,
       if(sign = 1, acquired, taken) AS high,
       max(taken) OVER (PARTITION BY account_id, coin) AS finally_taken
FROM covered
WINDOW w AS (PARTITION BY account_id, coin ORDER BY date)
