WITH old AS $priced_days,
     new AS (WITH ledger AS $import_ledger SELECT * FROM $priced_days)
SELECT account_id, date,
       count(*) FILTER (old.quantity IS DISTINCT FROM new.quantity
                        OR old.cost_basis IS DISTINCT FROM new.cost_basis) AS changed_positions,
       sum(old.value) AS old_value, sum(new.value) AS new_value,
       sum(old.cost_basis)::DOUBLE AS old_cost_basis, sum(new.cost_basis)::DOUBLE AS new_cost_basis
FROM old FULL JOIN new USING (account_id, date, coin)
GROUP BY ALL HAVING changed_positions > 0
