-- Monthly lines, spend, pieces and kilograms per category and type of the stored ledger.
WITH h AS (SELECT DISTINCT * FROM ledger_history)
SELECT strftime(purchased_at, '%Y-%m') AS month, coalesce(category, 'Other') AS category,
       coalesce(type, 'Other') AS type, count(*) AS lines, sum(cost) AS spend,
       sum(amount_ps) AS pieces, sum(mass_kg) AS mass_kg
FROM h GROUP BY ALL
