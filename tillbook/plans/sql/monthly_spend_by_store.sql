-- Monthly receipts, lines, spend and discounted lines per store of the stored ledger.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
g AS (
  SELECT strftime(purchased_at, '%Y-%m') AS month, place,
         count(DISTINCT (source_file, doc_index)) AS receipts, count(*) AS lines, sum(cost) AS spend,
         count(*) FILTER (WHERE discount = 'yes') AS discounted_lines
  FROM h GROUP BY ALL)
SELECT *, round(spend / receipts, 2) AS avg_receipt FROM g
