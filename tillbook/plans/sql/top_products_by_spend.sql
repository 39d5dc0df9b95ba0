-- The 20 products with the highest spend in each month.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
p AS (SELECT strftime(purchased_at, '%Y-%m') AS month, item_name, sum(cost) AS spend, count(*) AS lines
      FROM h WHERE item_name IS NOT NULL GROUP BY ALL HAVING sum(cost) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, item_name) AS rank FROM p)
SELECT month, rank, item_name, spend, lines FROM r WHERE rank <= 20
