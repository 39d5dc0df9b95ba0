-- Average and longest gap in days between the purchase dates of each product.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
d AS (SELECT DISTINCT item_name, CAST(purchased_at AS DATE) AS day FROM h WHERE item_name IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY item_name ORDER BY day) AS gap FROM d)
SELECT item_name, count(*) AS purchases, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) AS DOUBLE) / (count(*) - 1) AS avg_gap_days, max(gap) AS max_gap_days
FROM g GROUP BY ALL HAVING count(*) >= 2
