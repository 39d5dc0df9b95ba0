-- Receipts per number of distinct lines, per store, with their spend.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
r AS (SELECT place, source_file, doc_index, count(DISTINCT line_no) AS size, sum(cost) AS s
      FROM h GROUP BY ALL)
SELECT place, size, count(*) AS receipts, sum(s) AS spend FROM r GROUP BY ALL
