SELECT n.account_id, coin, current_price::DOUBLE AS price,
       received_quantity AS quantity_bought, sent_quantity AS quantity_sold,
       quantity AS current_quantity,
       received_cost_basis AS cost_basis_bought, sent_cost_basis AS cost_basis_sold,
       cost_basis AS current_cost_basis,
       coalesce(price * quantity, 0) AS value, value - cost_basis AS unrealized_return,
       coalesce(reported, 0)::DOUBLE AS realized_return
FROM $net_positions n
LEFT JOIN $leading_coins ON symbol = lower(coin)
LEFT JOIN (SELECT account_id, sent_currency, sum(realized_return) AS reported
           FROM ledger GROUP BY ALL) r ON r.account_id = n.account_id AND sent_currency = coin
