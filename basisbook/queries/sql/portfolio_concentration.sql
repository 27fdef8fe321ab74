WITH weights AS (
    SELECT account_id, date, symbol, sum(value) AS worth,
           sum(value) / sum(sum(value)) OVER (PARTITION BY account_id, date) AS weight
    FROM $priced_days GROUP BY account_id, date, symbol
)
SELECT account_id, date, count(*) AS symbols, sum(worth) AS value,
       first(symbol ORDER BY worth DESC, symbol) AS top_symbol, max(weight) AS top_weight,
       sum(weight * weight) AS concentration
FROM weights GROUP BY account_id, date
