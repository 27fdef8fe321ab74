WITH axis AS $lot_axis,
pieces AS (
    SELECT s.account_id, s.date AS date_sold, l.date AS date_acquired, s.currency,
           (least(s.high, l.high) - greatest(s.low, l.low))::DOUBLE AS quantity,
           s.unit_dollars AS unit_proceeds, l.unit_dollars AS unit_cost
    FROM axis s JOIN axis l USING (account_id, currency)
    WHERE s.is_sale AND l.is_lot AND l.low < s.high AND s.low < l.high
    UNION ALL
    SELECT account_id, date, NULL, currency, (quantity - (high - low))::DOUBLE, unit_dollars, 0
    FROM axis WHERE is_sale
)
SELECT account_id, date_sold, date_acquired, currency, quantity,
       quantity * unit_proceeds AS proceeds, quantity * unit_cost AS cost_basis,
       proceeds - cost_basis AS gain,
       CASE WHEN date_sold::DATE > date_acquired::DATE + INTERVAL 12 MONTH THEN 'long'
            WHEN date_acquired IS NOT NULL THEN 'short' END AS term
FROM pieces WHERE quantity > 0
