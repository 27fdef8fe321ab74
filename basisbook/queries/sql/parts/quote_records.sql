-- The market records that can serve as quotes.
SELECT * FROM $archive_market_quotes
WHERE id IS NOT NULL AND last_updated IS NOT NULL AND current_price > 0
