WITH old AS $fifo_disposals,
     new AS (WITH ledger AS $import_ledger SELECT * FROM $fifo_disposals)
SELECT coalesce(old.account_id, new.account_id) AS account_id,
       year(coalesce(old.date_sold, new.date_sold))::INT AS tax_year,
       count(*) FILTER (old.quantity IS NULL) AS added_lines,
       count(*) FILTER (new.quantity IS NULL) AS removed_lines,
       count(*) FILTER (old.quantity <> new.quantity) AS changed_lines,
       coalesce(sum(old.gain), 0) AS old_gain, coalesce(sum(new.gain), 0) AS new_gain,
       coalesce(sum(old.gain) FILTER (old.term = 'long'), 0) AS old_long_gain,
       coalesce(sum(new.gain) FILTER (new.term = 'long'), 0) AS new_long_gain
FROM old FULL JOIN new ON old.account_id = new.account_id AND old.date_sold = new.date_sold
                      AND old.date_acquired IS NOT DISTINCT FROM new.date_acquired
GROUP BY 1, 2 HAVING added_lines + removed_lines + changed_lines > 0
