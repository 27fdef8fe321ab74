SELECT * EXCLUDE (response_id) FROM $stream_price_history
