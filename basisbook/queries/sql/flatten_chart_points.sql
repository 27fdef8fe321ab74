SELECT response_id, position::INT AS position, id, epoch_ms(point[1]::BIGINT) AS point_time,
       point_time::DATE AS date, point[2] AS price, cap[2] AS market_cap, volume[2] AS total_volume
FROM (SELECT response_id, id, generate_subscripts(chart.prices, 1) AS position,
             unnest(chart.prices) AS point, unnest(chart.market_caps) AS cap,
             unnest(chart.total_volumes) AS volume
      FROM $chart_responses_checked)
WHERE position IS NOT NULL
