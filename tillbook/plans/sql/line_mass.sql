-- Mass in kg per line: pack size x pieces, else fractional quantity, else 0; CSV from quantity only.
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
  FROM e WHERE x.sellLine IS NOT NULL), latest AS (
  SELECT * FROM csv_receipt_lines
  QUALIFY received_at = max(received_at) OVER (PARTITION BY source_file)),
cl AS (
  SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1),
p AS (SELECT *, regexp_extract(name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 1) AS pn,
             regexp_extract(name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 2) AS pu,
             CASE WHEN q IS NOT NULL AND q = floor(q) THEN CAST(q AS INT) ELSE 1 END AS ps FROM s),
u AS (SELECT *, CASE WHEN pu IN ('g', 'ml') THEN try_cast(replace(pn, ',', '.') AS DECIMAL(18,6)) / 1000
                     WHEN pu IN ('kg', 'l') THEN try_cast(replace(pn, ',', '.') AS DECIMAL(18,6)) END AS unit_kg FROM p),
cq AS (SELECT *, try_cast(nullif(trim(quantity), '') AS DECIMAL(18,6)) AS q FROM cl WHERE (quantity IS NULL OR regexp_matches(quantity, '^\s*$') OR regexp_matches(quantity, '^\s*[+-]?\d+(\.\d+)?\s*$')))
SELECT 'json' AS fmt, source_file, doc_index, line_no,
       CAST(CASE WHEN unit_kg IS NOT NULL THEN unit_kg * ps WHEN q IS NOT NULL AND q <> floor(q) THEN q ELSE 0 END
            AS DECIMAL(18,6)) AS mass_kg FROM u
UNION ALL
SELECT 'csv', source_file, 0, line_no,
       CAST(CASE WHEN q IS NULL THEN NULL WHEN q = floor(q) THEN 0 ELSE q END AS DECIMAL(18,6)) FROM cq
