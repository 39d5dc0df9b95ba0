-- Per current CSV file: lines accepted and quarantined, gross, discounts, net and purchase date.
WITH latest AS (
  SELECT * FROM csv_receipt_lines
  QUALIFY received_at = max(received_at) OVER (PARTITION BY source_file)),
cl AS (
  SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1),
c AS (SELECT *, (quantity IS NULL OR regexp_matches(quantity, '^\s*$') OR regexp_matches(quantity, '^\s*[+-]?\d+(\.\d+)?\s*$')) AND (price IS NULL OR regexp_matches(price, '^\s*$') OR regexp_matches(price, '^\s*[+-]?\d+(\.\d+)?\s*$')) AND (discount_value IS NULL OR regexp_matches(discount_value, '^\s*$') OR regexp_matches(discount_value, '^\s*[+-]?\d+(\.\d+)?\s*$'))
                AND regexp_matches(coalesce(date, ''), '^\d{4}-\d{2}-\d{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL AS ok,
             try_cast(nullif(trim(price), '') AS DECIMAL(28,8)) AS pr,
             try_cast(nullif(trim(discount_value), '') AS DECIMAL(28,8)) AS dv FROM cl)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS quarantined,
       CAST(sum(pr) FILTER (WHERE ok) AS DECIMAL(28,2)) AS gross,
       CAST(sum(abs(coalesce(dv, 0))) FILTER (WHERE ok AND pr IS NOT NULL) AS DECIMAL(28,2)) AS discounts,
       CAST(sum(pr) FILTER (WHERE ok) - sum(abs(coalesce(dv, 0))) FILTER (WHERE ok AND pr IS NOT NULL) AS DECIMAL(28,2)) AS net,
       min(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) FILTER (WHERE ok) AS purchase_date
FROM c GROUP BY source_file
