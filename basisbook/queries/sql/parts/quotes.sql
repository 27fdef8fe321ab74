-- One price per coin and instant: that of the latest delivery.
SELECT id, last_updated AS quoted_at, current_price AS price
FROM $quote_records
QUALIFY row_number() OVER (PARTITION BY id, last_updated
                           ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
