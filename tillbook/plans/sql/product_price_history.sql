-- Monthly unit price range of products bought by the piece.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
p AS (SELECT *, CAST(cost AS DOUBLE) / amount_ps AS unit_price FROM h
      WHERE item_name IS NOT NULL AND cost IS NOT NULL AND amount_ps > 0 AND coalesce(mass_kg, 0) = 0)
SELECT item_name, place, strftime(purchased_at, '%Y-%m') AS month, count(*) AS lines,
       min(unit_price) AS min_price, max(unit_price) AS max_price, avg(unit_price) AS avg_price
FROM p GROUP BY ALL
