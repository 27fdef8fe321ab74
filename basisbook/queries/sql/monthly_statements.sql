WITH dated AS (
    SELECT *, date_trunc('month', date)::DATE AS own_month,
           unnest(generate_series(date_trunc('month', date), TIMESTAMP '2025-06-01',
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM $legs
)
SELECT account_id, coin, month_start, count(*) FILTER (own_month = month_start) AS legs,
       coalesce(sum(quantity) FILTER (own_month < month_start), 0)::DOUBLE AS opening,
       coalesce(sum(quantity) FILTER (own_month = month_start AND sign = 1), 0)::DOUBLE AS received,
       coalesce(-sum(quantity) FILTER (own_month = month_start AND sign = -1), 0)::DOUBLE AS sent,
       sum(quantity)::DOUBLE AS closing
FROM dated GROUP BY ALL HAVING legs > 0 OR opening <> 0
