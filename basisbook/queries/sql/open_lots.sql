SELECT account_id, date, currency, unit_dollars AS price,
       (high - greatest(low, finally_taken))::DOUBLE AS quantity,
       unit_dollars * (high - greatest(low, finally_taken))::DOUBLE AS cost_basis
FROM $lot_axis WHERE is_lot AND high > finally_taken
