-- Ledger rows of this run whose key the stored ledger does not hold yet.
WITH jl AS (
WITH cur AS (
  SELECT * FROM json_receipts
  QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1),
prof AS (SELECT * FROM store_profiles WHERE fmt = 'json'),
kw AS (
  SELECT DISTINCT category, coalesce(type, 'Other') AS type, keyword, lower(keyword) AS keyword_lc
  FROM (SELECT category, type, unnest(keywords) AS keyword FROM keyword_rules)
  WHERE keyword IS NOT NULL AND NOT regexp_matches(keyword, '^\s*$')),
docs AS (
  SELECT source_file, doc_index, body,
         list_filter(list_transform(coalesce(header, []), lambda h: h.headerData.date), lambda d: d IS NOT NULL)[1] AS raw_date
  FROM cur),
timed AS (
  SELECT d.*, timezone(p.tz, CASE WHEN regexp_matches(raw_date,
           '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)$')
           THEN try_cast(raw_date AS TIMESTAMPTZ) END) AS purchased_at,
         p.place, p.currency, p.ex_rate
  FROM docs d, prof p),
e AS (
  SELECT t.*, i - 1 AS line_no, body[i] AS x, CASE WHEN i < len(body) THEN body[i + 1] END AS nxt
  FROM timed t, range(1, len(coalesce(body, [])) + 1) r(i)
  WHERE t.purchased_at IS NOT NULL),
s AS (
  SELECT source_file, doc_index, line_no, purchased_at, place, currency, ex_rate,
         x.sellLine.name AS item_name, x.sellLine.total AS total,
         CASE WHEN nxt.sellLine IS NULL AND nxt.discountLine IS NOT NULL THEN nxt.discountLine.value END AS dv,
         CASE WHEN nxt.sellLine IS NULL AND nxt.discountLine IS NOT NULL THEN nxt.discountLine.isDiscount END AS isd,
         try_cast(nullif(regexp_extract(replace(x.sellLine.quantity, ',', '.'),
                  '^\s*([+-]?\d+(?:\.\d+)?)\s*$', 1), '') AS DECIMAL(18,6)) AS q,
         regexp_extract(x.sellLine.name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 1) AS pn,
         regexp_extract(x.sellLine.name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 2) AS pu
  FROM e WHERE x.sellLine IS NOT NULL),
v AS (
  SELECT *, CASE WHEN q IS NOT NULL AND q = floor(q) THEN CAST(q AS INT) ELSE 1 END AS amount_ps,
         CASE WHEN pu IN ('g', 'ml') THEN try_cast(replace(pn, ',', '.') AS DECIMAL(18,6)) / 1000
              WHEN pu IN ('kg', 'l') THEN try_cast(replace(pn, ',', '.') AS DECIMAL(18,6)) END AS unit_kg,
         CAST(CASE WHEN isd IS NOT NULL THEN CAST(total - dv AS DECIMAL(20,0)) ELSE CAST(total AS DECIMAL(20,0)) END
              / 100 AS DECIMAL(18,2)) AS cost
  FROM s),
best AS (
  SELECT v.source_file, v.doc_index, v.line_no,
         arg_min(struct_pack(c := k.category, t := k.type),
                 struct_pack(p := instr(lower(v.item_name), k.keyword_lc), l := -length(k.keyword_lc),
                             c := k.category, t := k.type, k := k.keyword)) AS b
  FROM v JOIN kw k ON contains(lower(v.item_name), k.keyword_lc)
  GROUP BY ALL)
SELECT v.source_file, v.doc_index, v.line_no, place, item_name, purchased_at, cost, amount_ps,
       CAST(CASE WHEN unit_kg IS NOT NULL THEN unit_kg * amount_ps
                 WHEN q IS NOT NULL AND q <> floor(q) THEN q ELSE 0 END AS DECIMAL(18,6)) AS mass_kg,
       CASE WHEN isd IS NOT NULL THEN 'yes' ELSE 'no' END AS discount, currency, ex_rate,
       CAST(round(cost * ex_rate, 2) AS DECIMAL(18,2)) AS amount_pln,
       coalesce(best.b.c, 'Other') AS category, coalesce(best.b.t, 'Other') AS type
FROM v LEFT JOIN best USING (source_file, doc_index, line_no)

), cl_ AS (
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

), led AS (SELECT * FROM jl UNION ALL SELECT * FROM cl_)
SELECT * FROM led WHERE NOT EXISTS (SELECT 1 FROM ledger_history h WHERE h.source_file = led.source_file AND h.doc_index = led.doc_index AND h.line_no = led.line_no)
