-- Receipts and spend by weekday (1 = Monday) and hour of the purchase time, per store.
WITH h AS (SELECT DISTINCT * FROM ledger_history)
SELECT place, isodow(purchased_at) AS weekday, hour(purchased_at) AS hour,
       count(DISTINCT (source_file, doc_index)) AS receipts, sum(cost) AS spend
FROM h GROUP BY ALL
