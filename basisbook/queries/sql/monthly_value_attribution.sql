WITH later AS $priced_days,
     earlier AS (SELECT * REPLACE (date + 1 AS date) FROM later)
SELECT account_id, date_trunc('month', date)::DATE AS month_start,
       coalesce(sum(e.quantity::DOUBLE * (l.price - e.price)::DOUBLE), 0) AS price_effect,
       sum(coalesce((l.quantity - e.quantity)::DOUBLE * l.price::DOUBLE, l.value, -e.value))
           AS holdings_effect
FROM later l FULL JOIN earlier e USING (account_id, date, coin)
WHERE date BETWEEN DATE '2024-07-02' AND DATE '2025-06-30'
GROUP BY ALL
