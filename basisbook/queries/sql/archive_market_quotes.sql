WITH numbers AS (
    SELECT response_id, position, fetched_at, id, symbol, name, image, record,
           unnest(from_json(record, '{
               "current_price": "DOUBLE", "market_cap": "DOUBLE",
               "fully_diluted_valuation": "DOUBLE", "total_volume": "DOUBLE",
               "high_24h": "DOUBLE", "low_24h": "DOUBLE", "price_change_24h": "DOUBLE",
               "price_change_percentage_24h": "DOUBLE", "market_cap_change_24h": "DOUBLE",
               "market_cap_change_percentage_24h": "DOUBLE", "circulating_supply": "DOUBLE",
               "total_supply": "DOUBLE", "max_supply": "DOUBLE",
               "ath": "DOUBLE", "ath_change_percentage": "DOUBLE",
               "atl": "DOUBLE", "atl_change_percentage": "DOUBLE",
               "price_change_percentage_14d_in_currency": "DOUBLE",
               "price_change_percentage_1h_in_currency": "DOUBLE",
               "price_change_percentage_1y_in_currency": "DOUBLE",
               "price_change_percentage_200d_in_currency": "DOUBLE",
               "price_change_percentage_24h_in_currency": "DOUBLE",
               "price_change_percentage_30d_in_currency": "DOUBLE",
               "price_change_percentage_7d_in_currency": "DOUBLE"}'))
    FROM $feed_records WHERE feed = 'market'
), filled AS (
    SELECT response_id, position, fetched_at, id, symbol, name, image, record,
           coalesce(COLUMNS(* EXCLUDE (response_id, position, fetched_at, id, symbol, name, image,
                                       record)), 0)
    FROM numbers
)
SELECT * EXCLUDE (record)
         REPLACE (round(market_cap)::BIGINT AS market_cap,
                  round(fully_diluted_valuation)::BIGINT AS fully_diluted_valuation,
                  round(total_volume)::BIGINT AS total_volume),
       round(TRY_CAST(record ->> 'market_cap_rank' AS DOUBLE))::INT AS market_cap_rank,
       CASE WHEN json_type(record, 'roi') = 'OBJECT'
            THEN coalesce(TRY_CAST(record ->> '/roi/percentage' AS DOUBLE), 0) END AS roi,
       TRY_CAST(record ->> 'ath_date' AS TIMESTAMP) AS ath_date,
       TRY_CAST(record ->> 'atl_date' AS TIMESTAMP) AS atl_date,
       TRY_CAST(record ->> 'last_updated' AS TIMESTAMP) AS last_updated
FROM filled
