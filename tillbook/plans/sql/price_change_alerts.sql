-- Products whose average unit price rose more than 10% against their previous month.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
p AS (SELECT item_name, place, strftime(purchased_at, '%Y-%m') AS month, avg(CAST(cost AS DOUBLE) / amount_ps) AS avg_price
      FROM h WHERE item_name IS NOT NULL AND cost IS NOT NULL AND amount_ps > 0 AND coalesce(mass_kg, 0) = 0 GROUP BY ALL),
l AS (SELECT *, lag(month) OVER w AS prev_month, lag(avg_price) OVER w AS prev_price FROM p
      WINDOW w AS (PARTITION BY item_name, place ORDER BY month))
SELECT item_name, place, month, prev_month, prev_price, avg_price, avg_price / prev_price - 1 AS change
FROM l WHERE prev_month IS NOT NULL AND avg_price > 1.10 * prev_price
