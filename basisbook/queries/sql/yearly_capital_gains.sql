SELECT account_id, year(date_sold)::INT AS tax_year, coalesce(term, 'unknown') AS term,
       count(DISTINCT date_sold) AS sale_count, count(*) AS pieces,
       sum(proceeds) AS proceeds, sum(cost_basis) AS cost_basis, sum(gain) AS gain
FROM $fifo_disposals GROUP BY ALL
