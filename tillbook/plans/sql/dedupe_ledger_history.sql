-- Groups of stored rows equal in every column that occur twice or more.
SELECT source_file, doc_index, line_no, load_id, count(*) AS copies FROM ledger_history
GROUP BY source_file, doc_index, line_no, place, item_name, purchased_at, cost, amount_ps, mass_kg, discount, currency,
         ex_rate, amount_pln, category, type, load_id, loaded_at
HAVING count(*) >= 2
