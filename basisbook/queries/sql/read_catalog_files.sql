SELECT response_id, position, id, symbol, name FROM $feed_records WHERE feed = 'catalog'
