-- Ledger rows of the current CSV lines that pass the number and date checks.
WITH latest AS (
  SELECT * FROM csv_receipt_lines
  QUALIFY received_at = max(received_at) OVER (PARTITION BY source_file)),
cur AS (
  SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1),
prof AS (SELECT * FROM store_profiles WHERE fmt = 'csv'),
kw AS (
  SELECT DISTINCT category, coalesce(type, 'Other') AS type, keyword, lower(keyword) AS keyword_lc
  FROM (SELECT category, type, unnest(keywords) AS keyword FROM keyword_rules)
  WHERE keyword IS NOT NULL AND NOT regexp_matches(keyword, '^\s*$')),
chk AS (
  SELECT c.*, p.place, p.currency, p.ex_rate,
         (quantity IS NULL OR regexp_matches(quantity, '^\s*$') OR regexp_matches(quantity, '^\s*[+-]?\d+(\.\d+)?\s*$'))
     AND (price IS NULL OR regexp_matches(price, '^\s*$') OR regexp_matches(price, '^\s*[+-]?\d+(\.\d+)?\s*$'))
     AND (discount_value IS NULL OR regexp_matches(discount_value, '^\s*$')
          OR regexp_matches(discount_value, '^\s*[+-]?\d+(\.\d+)?\s*$')) AS numbers_ok,
         CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
  FROM cur c, prof p),
v AS (
  SELECT *, try_cast(nullif(trim(quantity), '') AS DECIMAL(18,6)) AS q,
         try_cast(nullif(trim(price), '') AS DECIMAL(28,8)) AS pr,
         try_cast(nullif(trim(discount_value), '') AS DECIMAL(28,8)) AS dv,
         regexp_matches(coalesce(time, ''), '^([01]?\d|2[0-3]):([0-5]\d)$') AS time_ok
  FROM chk WHERE numbers_ok AND d IS NOT NULL),
best AS (
  SELECT v.source_file, v.line_no,
         arg_min(struct_pack(c := k.category, t := k.type),
                 struct_pack(p := instr(lower(v.item_name), k.keyword_lc), l := -length(k.keyword_lc),
                             c := k.category, t := k.type, k := k.keyword)) AS b
  FROM v JOIN kw k ON contains(lower(v.item_name), k.keyword_lc)
  GROUP BY ALL)
SELECT v.source_file, 0 AS doc_index, v.line_no, place, item_name,
       CASE WHEN time_ok THEN CAST(d AS TIMESTAMP)
                 + to_hours(CAST(split_part(time, ':', 1) AS INT)) + to_minutes(CAST(split_part(time, ':', 2) AS INT))
            ELSE CAST(d AS TIMESTAMP) END AS purchased_at,
       CAST(pr - abs(coalesce(dv, 0)) AS DECIMAL(18,2)) AS cost,
       CAST(floor(q) AS INT) AS amount_ps,
       CAST(CASE WHEN q IS NULL THEN NULL WHEN q = floor(q) THEN 0 ELSE q END AS DECIMAL(18,6)) AS mass_kg,
       discount, currency, ex_rate,
       CAST(round(CAST(pr - abs(coalesce(dv, 0)) AS DECIMAL(18,2)) * ex_rate, 2) AS DECIMAL(18,2)) AS amount_pln,
       coalesce(best.b.c, 'Other') AS category, coalesce(best.b.t, 'Other') AS type
FROM v LEFT JOIN best USING (source_file, line_no)
