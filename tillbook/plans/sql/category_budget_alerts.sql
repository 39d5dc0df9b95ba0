-- Months in which a category's spending went over its limit.
WITH spent AS (
    SELECT coalesce(category, 'Other') AS category, strftime(purchased_at, '%Y-%m') AS month, sum(amount_pln) AS spend_pln
    FROM (SELECT DISTINCT * FROM ledger_history) GROUP BY ALL),
limits AS (
    SELECT category, min(round(monthly_limit * ex_rate, 2)) AS limit_pln FROM budget_rules GROUP BY category)
SELECT category, month, spend_pln, limit_pln, spend_pln - limit_pln AS over_pln
FROM spent JOIN limits USING (category) WHERE spend_pln > limit_pln
