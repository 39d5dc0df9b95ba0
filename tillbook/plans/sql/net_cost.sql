-- Net line cost and discount flag: JSON from hundredths, CSV price minus absolute discount.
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
ca AS (
  SELECT *, try_cast(nullif(trim(quantity), '') AS DECIMAL(18,6)) AS q,
         try_cast(nullif(trim(price), '') AS DECIMAL(28,8)) AS pr,
         try_cast(nullif(trim(discount_value), '') AS DECIMAL(28,8)) AS dv2
  FROM cl
  WHERE (quantity IS NULL OR regexp_matches(quantity, '^\s*$') OR regexp_matches(quantity, '^\s*[+-]?\d+(\.\d+)?\s*$')) AND (price IS NULL OR regexp_matches(price, '^\s*$') OR regexp_matches(price, '^\s*[+-]?\d+(\.\d+)?\s*$')) AND (discount_value IS NULL OR regexp_matches(discount_value, '^\s*$') OR regexp_matches(discount_value, '^\s*[+-]?\d+(\.\d+)?\s*$'))
    AND regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)
SELECT 'json' AS fmt, source_file, doc_index, line_no,
       CAST(CASE WHEN isd IS NOT NULL THEN CAST(total - dv AS DECIMAL(20,0)) ELSE CAST(total AS DECIMAL(20,0)) END
            / 100 AS DECIMAL(18,2)) AS cost,
       CASE WHEN isd IS NOT NULL THEN 'yes' ELSE 'no' END AS discount FROM s
UNION ALL
SELECT 'csv', source_file, 0, line_no, CAST(pr - abs(coalesce(dv2, 0)) AS DECIMAL(18,2)), discount FROM ca
