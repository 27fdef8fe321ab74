WITH held AS (
    SELECT request_id, r.account_id, cutoff::DATE AS date, coin, lower(coin) AS symbol,
           sum(l.quantity)::DOUBLE AS quantity, sum(l.cost_basis)::DOUBLE AS cost_basis
    FROM valuation_requests r JOIN $legs l ON l.account_id = r.account_id AND l.date <= r.cutoff
    GROUP BY request_id, r.account_id, cutoff, coin
    HAVING sum(l.quantity) > 0 AND sum(l.cost_basis) > 1
)
SELECT account_id, date, coin, quantity, price::DOUBLE * quantity AS value, cost_basis, request_id
FROM held JOIN $daily_prices USING (symbol, date)
WHERE price > 0
QUALIFY request_id = max(request_id) OVER (PARTITION BY account_id, date, coin)
