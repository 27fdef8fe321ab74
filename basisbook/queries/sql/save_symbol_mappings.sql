SELECT symbol, id FROM user_coins
UNION ALL
SELECT symbol, id FROM $resolve_symbols WHERE status IN ('unique', 'chosen')
