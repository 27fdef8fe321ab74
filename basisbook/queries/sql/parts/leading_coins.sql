-- The largest coin of each symbol in the snapshot.
SELECT symbol, id, current_price, market_cap, count(*) OVER (PARTITION BY symbol) - 1 AS namesakes
FROM market_snapshot
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY market_cap DESC NULLS LAST, id) = 1
