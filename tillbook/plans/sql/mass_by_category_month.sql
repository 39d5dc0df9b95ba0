-- Kilograms, spend and lines of goods with a known mass, per month and category.
WITH h AS (SELECT DISTINCT * FROM ledger_history)
SELECT strftime(purchased_at, '%Y-%m') AS month, coalesce(category, 'Other') AS category,
       sum(mass_kg) AS kg, sum(cost) AS spend, count(*) AS lines
FROM h WHERE mass_kg > 0 GROUP BY ALL
