-- Ledger rows of the documents and till lines that the ledger rejects, where date and numbers are readable in a wider form.
WITH kw AS (
  SELECT DISTINCT category, coalesce(type, 'Other') AS type, keyword, lower(keyword) AS keyword_lc
  FROM (SELECT category, type, unnest(keywords) AS keyword FROM keyword_rules)
  WHERE keyword IS NOT NULL AND NOT regexp_matches(keyword, '^\s*$')),
-- documents
docs AS (
  SELECT source_file, doc_index, body,
         list_filter(list_transform(coalesce(header, []), lambda h: h.headerData.date), lambda d: d IS NOT NULL) AS dates
  FROM json_receipts
  QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1),
read_dates AS (
  SELECT source_file, doc_index, i,
         coalesce(timezone(p.tz, CASE WHEN regexp_matches(dates[i], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)$')
                                 THEN try_cast(dates[i] AS TIMESTAMPTZ) END),
                  CASE WHEN regexp_matches(dates[i], '^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}$')
                       THEN try_strptime(dates[i], '%d.%m.%Y %H:%M') END) AS moment,
         regexp_matches(dates[i], 'T') AND moment IS NOT NULL AS iso
  FROM docs, (SELECT tz FROM store_profiles WHERE fmt = 'json') p, range(1, len(dates) + 1) r(i)),
timed AS (
  SELECT source_file, doc_index, arg_min(moment, i) FILTER (moment IS NOT NULL) AS purchased_at
  FROM read_dates GROUP BY ALL HAVING NOT bool_or(i = 1 AND iso)),
elements AS (
  SELECT d.source_file, d.doc_index, i - 1 AS line_no, purchased_at, body[i] AS x, CASE WHEN i < len(body) THEN body[i + 1] END AS nxt
  FROM docs d JOIN timed t USING (source_file, doc_index), range(1, len(coalesce(body, [])) + 1) r(i)
  WHERE purchased_at IS NOT NULL),
sales AS (
  SELECT source_file, doc_index, line_no, purchased_at, x.sellLine.name AS item_name, x.sellLine.total AS total,
         CASE WHEN nxt.sellLine IS NULL THEN nxt.discountLine END AS disc,
         try_cast(nullif(regexp_extract(replace(x.sellLine.quantity, ',', '.'), '^\s*([+-]?\d+(?:\.\d+)?)\s*$', 1), '') AS DECIMAL(18,6)) AS q,
         try_cast(replace(nullif(regexp_extract(x.sellLine.name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 1), ''), ',', '.') AS DECIMAL(18,6)) AS pack,
         regexp_extract(x.sellLine.name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', 2) AS unit
  FROM elements WHERE x.sellLine IS NOT NULL),
json_rows AS (
  SELECT 'json' AS fmt, source_file, doc_index, line_no, item_name, purchased_at,
         CAST((total - CASE WHEN disc.isDiscount IS NULL THEN 0 ELSE disc.value END) / 100 AS DECIMAL(18,2)) AS cost,
         CASE WHEN q = floor(q) THEN CAST(q AS INT) ELSE 1 END AS amount_ps,
         CAST(CASE WHEN pack IS NOT NULL THEN pack / CASE WHEN unit IN ('g', 'ml') THEN 1000 ELSE 1 END
                                              * CASE WHEN q = floor(q) THEN CAST(q AS INT) ELSE 1 END
                   WHEN q <> floor(q) THEN q ELSE 0 END AS DECIMAL(18,6)) AS mass_kg,
         CASE WHEN disc.isDiscount IS NULL THEN 'no' ELSE 'yes' END AS discount, 'date' AS repairs
  FROM sales),
-- till lines
latest AS (SELECT * FROM csv_receipt_lines QUALIFY received_at = max(received_at) OVER (PARTITION BY source_file)),
lines AS (
  SELECT *, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS iso_day,
         coalesce(iso_day, CASE WHEN regexp_matches(date, '^\d{2}\.\d{2}\.\d{4}$') THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END) AS own_day,
         list_transform([quantity, price, discount_value], lambda n: nullif(trim(coalesce(n, '')), '')) AS n,
         len(list_filter(n, lambda v: v IS NOT NULL AND NOT regexp_matches(v, '^[+-]?\d+(\.\d+)?$'))) > 0 AS wrong_number,
         len(list_filter(n, lambda v: v IS NOT NULL AND NOT regexp_matches(v, '^[+-]?\d+([.,]\d+)?$'))) > 0 AS unreadable
  FROM latest QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1),
first_day AS (
  SELECT source_file, arg_min(struct_pack(d := own_day, t := time), line_no) AS f FROM lines WHERE own_day IS NOT NULL GROUP BY ALL),
mended AS (
  SELECT l.*, coalesce(own_day, f.d) AS day, CASE WHEN own_day IS NULL THEN f.t ELSE time END AS clock,
         try_cast(replace(n[1], ',', '.') AS DECIMAL(18,6)) AS q, try_cast(replace(n[2], ',', '.') AS DECIMAL(28,8)) AS p,
         coalesce(try_cast(replace(n[3], ',', '.') AS DECIMAL(28,8)), 0) AS dv
  FROM lines l LEFT JOIN first_day USING (source_file)
  WHERE (wrong_number OR iso_day IS NULL) AND NOT unreadable),
csv_rows AS (
  SELECT 'csv' AS fmt, source_file, 0 AS doc_index, line_no, item_name,
         CAST(day AS TIMESTAMP) + CASE WHEN regexp_matches(clock, '^([01]?\d|2[0-3]):([0-5]\d)$')
           THEN to_minutes(60 * CAST(split_part(clock, ':', 1) AS INT) + CAST(split_part(clock, ':', 2) AS INT)) ELSE to_minutes(0) END AS purchased_at,
         CAST(p - abs(dv) AS DECIMAL(18,2)) AS cost, CAST(floor(q) AS INT) AS amount_ps,
         CAST(CASE WHEN q = floor(q) THEN 0 ELSE q END AS DECIMAL(18,6)) AS mass_kg, discount,
         concat_ws(', ', CASE WHEN iso_day IS NULL THEN 'date' END, CASE WHEN wrong_number THEN 'number' END) AS repairs
  FROM mended WHERE day IS NOT NULL),
booked AS (SELECT * FROM json_rows UNION ALL SELECT * FROM csv_rows),
best AS (
  SELECT item_name, arg_min(struct_pack(c := k.category, t := k.type),
                            struct_pack(p := instr(lower(item_name), keyword_lc), l := -length(keyword_lc), c := k.category, t := k.type)) AS b
  FROM (SELECT DISTINCT item_name FROM booked) JOIN kw k ON contains(lower(item_name), keyword_lc) GROUP BY ALL)
SELECT source_file, doc_index, line_no, place, item_name, purchased_at, cost, amount_ps, mass_kg, discount, currency, ex_rate,
       CAST(round(cost * ex_rate, 2) AS DECIMAL(18,2)) AS amount_pln,
       coalesce(b.c, 'Other') AS category, coalesce(b.t, 'Other') AS type, repairs
FROM booked JOIN store_profiles USING (fmt) LEFT JOIN best USING (item_name)
