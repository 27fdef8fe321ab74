-- Today's totals, over those of a build that ended at 18:00 on the last day of last month.
WITH earlier_held AS (
    SELECT account_id, cutoff::DATE AS date, lower(coin) AS symbol,
           sum(l.quantity)::DOUBLE AS quantity, sum(l.cost_basis)::DOUBLE AS cost_basis
    FROM $legs l
    JOIN (SELECT TIMESTAMP '2025-05-31 18:00:00' - to_days(range::INT) AS cutoff FROM range(365))
      ON l.date <= cutoff
    GROUP BY account_id, cutoff, coin
    HAVING sum(l.quantity) > 0 AND sum(l.cost_basis) > 1
), earlier AS (
    SELECT account_id, date, sum(price::DOUBLE * quantity) AS value, sum(cost_basis) AS cost_basis
    FROM earlier_held JOIN price_history USING (symbol, date)
    WHERE price > 0 GROUP BY account_id, date
)
SELECT account_id, date, coalesce(t.value, e.value) AS value,
       coalesce(t.cost_basis, e.cost_basis) AS cost_basis
FROM earlier e FULL JOIN $daily_totals t USING (account_id, date)
