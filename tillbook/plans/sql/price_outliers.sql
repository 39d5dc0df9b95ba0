-- Stored lines whose unit price is more than 5 median absolute deviations from the product's median at that store.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
p AS (SELECT *, round(CAST(cost AS DOUBLE) / amount_ps, 10) AS unit_price FROM h
      WHERE item_name IS NOT NULL AND cost IS NOT NULL AND amount_ps > 0 AND coalesce(mass_kg, 0) = 0),
m AS (SELECT item_name, place, median(unit_price) AS median_price FROM p GROUP BY ALL HAVING count(*) >= 5),
d AS (SELECT p.*, m.median_price, abs(p.unit_price - m.median_price) AS dev FROM p JOIN m USING (item_name, place)),
a AS (SELECT item_name, place, median(dev) AS mad FROM d GROUP BY ALL)
SELECT source_file, doc_index, line_no, item_name, place, unit_price, median_price, mad
FROM d JOIN a USING (item_name, place) WHERE mad > 0 AND dev > 5 * mad
