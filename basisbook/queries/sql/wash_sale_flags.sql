WITH moves AS (FROM ledger WHERE lower(received_currency) IS DISTINCT FROM lower(sent_currency))
SELECT s.account_id, s.date, lower(s.sent_currency) AS symbol, s.realized_return::DOUBLE AS loss,
       count(*) AS replacements, sum(r.received_quantity)::DOUBLE AS replacement_quantity,
       loss * least(1, replacement_quantity / s.sent_quantity::DOUBLE) AS loss_at_risk
FROM moves s
JOIN moves r ON r.account_id = s.account_id AND lower(r.received_currency) = lower(s.sent_currency)
WHERE s.realized_return < 0 AND s.sent_quantity > 0 AND lower(s.sent_currency) <> 'usd'
  AND r.received_quantity > 0 AND abs(r.date::DATE - s.date::DATE) <= 30
GROUP BY s.account_id, s.date, s.sent_currency, s.realized_return, s.sent_quantity
