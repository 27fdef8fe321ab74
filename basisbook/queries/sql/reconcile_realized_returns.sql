WITH sales AS (
    SELECT account_id, date_sold AS date, currency, sum(gain) AS gain,
           bool_or(date_acquired IS NULL) AS uncovered
    FROM $fifo_disposals GROUP BY ALL
)
SELECT account_id, currency, year(date)::INT AS tax_year, count(*) AS sale_count,
       count(*) FILTER (realized_return IS NULL) AS unreported_sales,
       count(*) FILTER (uncovered) AS uncovered_sales,
       coalesce(sum(realized_return), 0)::DOUBLE AS reported_gain, sum(gain) AS fifo_gain,
       reported_gain - fifo_gain AS difference
FROM sales JOIN ledger USING (account_id, date)
GROUP BY account_id, currency, tax_year
