SELECT symbol, row_number() OVER (ORDER BY market_cap DESC NULLS LAST, id)::INT AS place, id,
       current_price::DOUBLE AS current_price, market_cap, namesakes,
       market_cap / nullif(sum(market_cap) OVER (), 0) AS market_share
FROM $leading_coins
QUALIFY place <= 250
