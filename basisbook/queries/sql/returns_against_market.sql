SELECT account_id, count(*) AS return_days, product(factor) - 1 AS total_return,
       product(growth) - 1 AS market_return,
       if(min(growth) < max(growth), regr_slope(factor, growth), NULL) AS beta,
       stddev_samp(factor - growth) AS tracking_error
FROM $daily_factors JOIN $market_index USING (date)
GROUP BY account_id
