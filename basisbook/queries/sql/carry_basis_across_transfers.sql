WITH RECURSIVE axis AS $lot_axis,
transfers AS (
    SELECT r.account_id AS receiver, r.date AS received_at, s.account_id AS sender, s.currency,
           s.low - r.low AS shift, r.low + (s.high - s.low) AS covered_to
    FROM $match_transfers m
    JOIN axis s ON s.account_id = m.account_id AND s.date = m.sent_at
    JOIN axis r ON r.account_id = m.to_account_id AND r.date = m.received_at
    QUALIFY row_number() OVER (PARTITION BY r.account_id, r.date ORDER BY s.date, s.account_id) = 1
), pieces AS (
    SELECT account_id, currency, s.date AS date_sold, l.date AS date_received,
           s.unit_dollars AS unit_proceeds, greatest(s.low, l.low) AS low, least(s.high, l.high) AS high
    FROM axis s JOIN axis l USING (account_id, currency)
    WHERE s.is_sale AND l.is_lot AND l.low < s.high AND s.low < l.high
    UNION ALL
    SELECT account_id, currency, NULL, date, NULL, greatest(low, finally_taken), high
    FROM axis WHERE is_lot AND high > finally_taken
), hops AS (
    -- Each piece in its own lot, and then in every lot that it came through.
    SELECT *, account_id AS holder, date_received AS lot_date FROM pieces
    UNION ALL
    SELECT h.account_id, h.currency, date_sold, date_received, unit_proceeds,
           greatest(h.low + shift, l.low), least(least(h.high, covered_to) + shift, l.high),
           sender, l.date
    FROM hops h
    JOIN transfers t ON receiver = holder AND received_at = lot_date AND h.low < covered_to
    JOIN axis l ON l.account_id = sender AND l.currency = t.currency AND l.is_lot
               AND l.low < least(h.high, covered_to) + shift AND h.low + shift < l.high
), parts AS (
    SELECT h.account_id, date_sold, date_received, holder AS origin_account_id,
           lot_date AS date_acquired, h.currency, unit_proceeds, l.unit_dollars AS unit_cost,
           sum(h.high - greatest(h.low, covered_to))::DOUBLE AS quantity
    FROM hops h
    JOIN axis l ON l.account_id = holder AND l.date = lot_date AND l.is_lot
    LEFT JOIN transfers ON receiver = holder AND received_at = lot_date
    WHERE h.high > greatest(h.low, covered_to)
    GROUP BY ALL
    UNION ALL
    SELECT account_id, date, NULL, NULL, NULL, currency, unit_dollars, 0,
           (quantity - (high - low))::DOUBLE
    FROM axis WHERE is_sale AND quantity > high - low
)
SELECT * EXCLUDE (unit_proceeds, unit_cost), quantity * unit_proceeds AS proceeds,
       quantity * unit_cost AS cost_basis, proceeds - cost_basis AS gain,
       CASE date_sold::DATE > date_acquired::DATE + INTERVAL 12 MONTH
            WHEN true THEN 'long' WHEN false THEN 'short' END AS term
FROM parts
