-- Average unit price of the same product (normalised name) across stores.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
p AS (SELECT regexp_replace(trim(lower(item_name)), '\s+', ' ', 'g') AS product_key, place, CAST(cost AS DOUBLE) / amount_ps AS u
      FROM h WHERE item_name IS NOT NULL AND cost IS NOT NULL AND amount_ps > 0 AND coalesce(mass_kg, 0) = 0),
g AS (SELECT product_key, place, count(*) AS lines, avg(u) AS avg_price FROM p GROUP BY ALL)
SELECT product_key, place, lines, avg_price, avg_price <= min(avg_price) OVER (PARTITION BY product_key) * (1 + 1e-12) AS cheapest
FROM g QUALIFY count(*) OVER (PARTITION BY product_key) >= 2
