-- Stored rows whose class under the current dictionary differs from the stored class.
WITH kw AS (
  SELECT DISTINCT category, coalesce(type, 'Other') AS type, keyword, lower(keyword) AS keyword_lc
  FROM (SELECT category, type, unnest(keywords) AS keyword FROM keyword_rules)
  WHERE keyword IS NOT NULL AND NOT regexp_matches(keyword, '^\s*$')),
names AS (SELECT DISTINCT item_name FROM ledger_history),
best AS (
  SELECT v.item_name,
         arg_min(struct_pack(c := k.category, t := k.type, w := k.keyword),
                 struct_pack(p := instr(lower(v.item_name), k.keyword_lc), l := -length(k.keyword_lc),
                             c := k.category, t := k.type, k := k.keyword)) AS b
  FROM names v JOIN kw k ON contains(lower(v.item_name), k.keyword_lc)
  GROUP BY ALL),
nc AS (SELECT n.item_name, coalesce(b.c, 'Other') AS new_category, coalesce(b.t, 'Other') AS new_type
       FROM names n LEFT JOIN best b USING (item_name))
SELECT DISTINCT h.source_file, h.doc_index, h.line_no, h.item_name, h.category, h.type, nc.new_category, nc.new_type
FROM ledger_history h JOIN nc ON h.item_name IS NOT DISTINCT FROM nc.item_name
WHERE h.category IS DISTINCT FROM nc.new_category OR h.type IS DISTINCT FROM nc.new_type
