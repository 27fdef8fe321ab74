WITH paused AS (
    SELECT *, date > lag(date) OVER (PARTITION BY account_id ORDER BY date) + INTERVAL 30 MINUTE
              AS after_pause
    FROM ledger
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY date) AS number
    FROM paused
)
SELECT account_id, min(date) AS started_at, max(date) AS ended_at, count(*) AS transactions,
       coalesce(sum(received_cost_basis), 0)::DOUBLE AS turnover,
       coalesce(sum(fee_cost_basis), 0)::DOUBLE AS fees,
       coalesce(sum(realized_return), 0)::DOUBLE AS realized_return
FROM numbered GROUP BY account_id, number
