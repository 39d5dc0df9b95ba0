-- Pack size in kg from JSON product names, strict and lenient patterns.
WITH cur AS (
  SELECT * FROM json_receipts
  QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1),
e AS (
  SELECT source_file, doc_index, i - 1 AS line_no, body[i] AS x, CASE WHEN i < len(body) THEN body[i + 1] END AS nxt
  FROM cur, range(1, len(coalesce(body, [])) + 1) r(i)),
s AS (
  SELECT source_file, doc_index, line_no, x.sellLine.name AS name, x.sellLine.quantity AS quantity,
         x.sellLine.total AS total,
         CASE WHEN nxt.sellLine IS NULL AND nxt.discountLine IS NOT NULL THEN nxt.discountLine.value END AS dv,
         CASE WHEN nxt.sellLine IS NULL AND nxt.discountLine IS NOT NULL THEN nxt.discountLine.isDiscount END AS isd,
         try_cast(nullif(regexp_extract(replace(x.sellLine.quantity, ',', '.'),
                  '^\s*([+-]?\d+(?:\.\d+)?)\s*$', 1), '') AS DECIMAL(18,6)) AS q
  FROM e WHERE x.sellLine IS NOT NULL)
SELECT source_file, doc_index, line_no, name,
       CAST(CASE WHEN regexp_extract(name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 2) IN ('g', 'ml') THEN try_cast(replace(regexp_extract(name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 1), ',', '.') AS DECIMAL(18,6)) / 1000 WHEN regexp_extract(name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 2) IN ('kg', 'l') THEN try_cast(replace(regexp_extract(name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 1), ',', '.') AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS strict_kg,
       CAST(CASE WHEN lower(regexp_extract(name, '(?i)(\d+(?:[.,]\d+)?)\s?(kg|g|ml|l)(?:\P{L}|$)', 2)) IN ('g', 'ml') THEN try_cast(replace(regexp_extract(name, '(?i)(\d+(?:[.,]\d+)?)\s?(kg|g|ml|l)(?:\P{L}|$)', 1), ',', '.') AS DECIMAL(18,6)) / 1000 WHEN lower(regexp_extract(name, '(?i)(\d+(?:[.,]\d+)?)\s?(kg|g|ml|l)(?:\P{L}|$)', 2)) IN ('kg', 'l') THEN try_cast(replace(regexp_extract(name, '(?i)(\d+(?:[.,]\d+)?)\s?(kg|g|ml|l)(?:\P{L}|$)', 1), ',', '.') AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS lenient_kg
FROM s
