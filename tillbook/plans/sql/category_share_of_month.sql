-- Each category's share of its month's spend.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
c AS (SELECT strftime(purchased_at, '%Y-%m') AS month, coalesce(category, 'Other') AS category,
             sum(cost) AS spend FROM h GROUP BY ALL)
SELECT month, category, spend,
       CASE WHEN sum(spend) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM c
