-- Names whose matching keywords belong to two or more (category, type) pairs.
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
    AND regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL), kw AS (
  SELECT DISTINCT category, coalesce(type, 'Other') AS type, keyword, lower(keyword) AS keyword_lc
  FROM (SELECT category, type, unnest(keywords) AS keyword FROM keyword_rules)
  WHERE keyword IS NOT NULL AND NOT regexp_matches(keyword, '^\s*$')),
lines AS (SELECT 'json' AS fmt, source_file, doc_index, line_no, name FROM s
          UNION ALL SELECT 'csv', source_file, 0, line_no, item_name FROM ca),
best AS (
  SELECT v.fmt, v.source_file, v.doc_index, v.line_no,
         arg_min(struct_pack(c := k.category, t := k.type, w := k.keyword),
                 struct_pack(p := instr(lower(v.name), k.keyword_lc), l := -length(k.keyword_lc),
                             c := k.category, t := k.type, k := k.keyword)) AS b
  FROM lines v JOIN kw k ON contains(lower(v.name), k.keyword_lc)
  GROUP BY ALL),
names AS (SELECT name AS item_name, count(*) AS lines FROM lines WHERE name IS NOT NULL GROUP BY name),
m AS (SELECT n.item_name, k.category, k.type, k.keyword, k.keyword_lc FROM names n JOIN kw k ON contains(lower(n.item_name), k.keyword_lc)),
pairs AS (SELECT item_name, count(DISTINCT (category, type)) AS n_types, list_sort(list(DISTINCT category || '/' || type)) AS ps FROM m GROUP BY item_name),
b AS (SELECT item_name, arg_min(struct_pack(c := category, t := type),
             struct_pack(p := instr(lower(item_name), keyword_lc), l := -length(keyword_lc), c := category, t := type, k := keyword)) AS b
      FROM m GROUP BY item_name)
SELECT p.item_name, p.n_types, b.b.c AS chosen_category, b.b.t AS chosen_type,
       list_filter(p.ps, lambda x: x <> b.b.c || '/' || b.b.t) AS others, n.lines
FROM pairs p JOIN b USING (item_name) JOIN names n USING (item_name) WHERE p.n_types >= 2
