-- Year-to-date spend per category, month by month.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
m AS (SELECT year(purchased_at) AS year, strftime(purchased_at, '%Y-%m') AS month,
             coalesce(category, 'Other') AS category, coalesce(sum(cost), 0) AS month_spend
      FROM h GROUP BY ALL)
SELECT year, month, category, month_spend,
       sum(month_spend) OVER (PARTITION BY year, category ORDER BY month) AS ytd_spend
FROM m
