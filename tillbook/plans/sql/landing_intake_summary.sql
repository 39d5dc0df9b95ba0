-- Daily intake of the landing area: files by route, repeats, accepted units and quarantined units.
WITH routed AS (
  SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day,
         CASE WHEN starts_with(regexp_extract(file_path, '[^/]*$'), '.') THEN 'skip'
              WHEN ends_with(lower(regexp_extract(file_path, '[^/]*$')), '.json') THEN 'json'
              WHEN ends_with(lower(regexp_extract(file_path, '[^/]*$')), '.csv') THEN 'csv' ELSE 'skip' END AS fmt,
         row_number() OVER (PARTITION BY file_path ORDER BY received_at, file_id) > 1 AS repeat
  FROM landing_files),
sj AS (
WITH f AS (SELECT * FROM landing_files
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at, file_id) = 1),
r AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM f),
j AS (SELECT file_id, file_path, received_at, regexp_replace(payload, '^\x{FEFF}', '') AS t FROM r
      WHERE NOT starts_with(file_name, '.') AND ends_with(lower(file_name), '.json') AND payload IS NOT NULL),
v AS (SELECT * FROM j WHERE t <> '' AND json_valid(t)),
d AS (SELECT file_id, file_path, received_at, 0 AS doc_index, CAST(t AS JSON) AS doc FROM v WHERE json_type(t) <> 'ARRAY'
      UNION ALL
      SELECT file_id, file_path, received_at, i - 1, json_extract(t, '$[*]')[i]
      FROM v, range(1, CAST(json_array_length(t) AS BIGINT) + 1) s(i) WHERE json_type(t) = 'ARRAY'),
p AS (SELECT *, coalesce(json_extract(doc, '$.header[*]'), []) AS hs, coalesce(json_extract(doc, '$.body[*]'), []) AS bs
      FROM d WHERE json_type(doc) = 'OBJECT'),
ok AS (
  SELECT * FROM p
  WHERE coalesce(json_type(doc, '$.header'), 'NULL') IN ('NULL', 'ARRAY')
    AND coalesce(json_type(doc, '$.body'), 'NULL') IN ('NULL', 'ARRAY')
    AND coalesce(list_bool_and(list_transform(hs, lambda h:
          json_type(h) IN ('NULL', 'OBJECT')
          AND coalesce(json_type(h, '$.headerData'), 'NULL') IN ('NULL', 'OBJECT'))), true)
    AND coalesce(list_bool_and(list_transform(bs, lambda e:
          json_type(e) IN ('NULL', 'OBJECT')
          AND coalesce(json_type(e, '$.sellLine'), 'NULL') IN ('NULL', 'OBJECT')
          AND coalesce(json_type(e, '$.sellLine.total'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
          AND coalesce(json_type(e, '$.discountLine'), 'NULL') IN ('NULL', 'OBJECT')
          AND coalesce(json_type(e, '$.discountLine.value'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
          AND coalesce(json_type(e, '$.discountLine.isDiscount'), 'NULL') IN ('NULL', 'BOOLEAN'))), true))
SELECT file_id, file_path, doc_index, received_at, len(bs) AS n_body,
       len(list_filter(bs, lambda e: coalesce(json_type(e, '$.sellLine'), 'NULL') = 'OBJECT')) AS n_sale,
       len(list_filter(bs, lambda e: coalesce(json_type(e, '$.sellLine'), 'NULL') <> 'OBJECT'
                                   AND coalesce(json_type(e, '$.discountLine'), 'NULL') = 'OBJECT')) AS n_discount,
       list_filter(list_transform(hs, lambda h: json_extract_string(h, '$.headerData.date')), lambda x: x IS NOT NULL)[1]
         AS first_date
FROM ok

),
sc AS (
WITH f AS (SELECT * FROM landing_files
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at, file_id) = 1),
r AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM f),
c AS (SELECT * FROM r WHERE NOT starts_with(file_name, '.') AND ends_with(lower(file_name), '.csv')
                        AND payload IS NOT NULL AND payload <> ''),
l AS (SELECT file_id, file_path, string_split(payload, chr(10)) AS ls FROM c),
x AS (SELECT file_id, file_path, i - 1 AS line_no, ls[i] AS orig, len(ls) AS n,
             regexp_replace(ls[i], '\r$', '') AS raw
      FROM l, range(1, len(ls) + 1) t(i)),
y AS (SELECT * FROM x WHERE line_no > 0 AND NOT (line_no = n - 1 AND orig = '')),
z AS (SELECT *, regexp_extract_all(raw || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fs FROM y),
u AS (SELECT file_id, file_path, line_no, len(fs) AS nf,
             list_transform(fs, lambda v: nullif(CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                                                      THEN replace(v[2:-2], '""', '"') ELSE v END, '')) AS g
      FROM z),
b AS (SELECT file_id, file_path, line_no, nf, g[1] AS item_name, g[2] AS quantity, g[3] AS price,
             g[4] AS discount_value, g[5] AS discount, g[6] AS time, g[7] AS date FROM u)
SELECT file_id, file_path, line_no, item_name, quantity, price, discount_value, discount, time, date
FROM b
WHERE nf <= 7
  AND (quantity IS NULL OR regexp_matches(quantity, '^\s*$') OR regexp_matches(quantity, '^\s*[+-]?\d+(\.\d+)?\s*$'))
  AND (price IS NULL OR regexp_matches(price, '^\s*$') OR regexp_matches(price, '^\s*[+-]?\d+(\.\d+)?\s*$'))
  AND (discount_value IS NULL OR regexp_matches(discount_value, '^\s*$')
       OR regexp_matches(discount_value, '^\s*[+-]?\d+(\.\d+)?\s*$'))
  AND regexp_matches(coalesce(date, ''), '^\d{4}-\d{2}-\d{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL

),
q AS (
WITH f AS (SELECT * FROM landing_files
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at, file_id) = 1),
r AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM f),
j AS (SELECT file_id, file_path, regexp_replace(payload, '^\x{FEFF}', '') AS t FROM r
      WHERE NOT starts_with(file_name, '.') AND ends_with(lower(file_name), '.json')),
v AS (SELECT * FROM j WHERE t <> '' AND json_valid(t)),
d AS (SELECT file_id, file_path, 0 AS doc_index, CAST(t AS JSON) AS doc FROM v WHERE json_type(t) <> 'ARRAY'
      UNION ALL
      SELECT file_id, file_path, i - 1, json_extract(t, '$[*]')[i]
      FROM v, range(1, CAST(json_array_length(t) AS BIGINT) + 1) s(i) WHERE json_type(t) = 'ARRAY'),
p AS (SELECT *, coalesce(json_extract(doc, '$.header[*]'), []) AS hs, coalesce(json_extract(doc, '$.body[*]'), []) AS bs
      FROM d),
jt AS (
  SELECT file_id, file_path, doc_index,
    json_type(doc) = 'OBJECT'
    AND coalesce(json_type(doc, '$.header'), 'NULL') IN ('NULL', 'ARRAY')
    AND coalesce(json_type(doc, '$.body'), 'NULL') IN ('NULL', 'ARRAY')
    AND coalesce(list_bool_and(list_transform(hs, lambda h:
          json_type(h) IN ('NULL', 'OBJECT')
          AND coalesce(json_type(h, '$.headerData'), 'NULL') IN ('NULL', 'OBJECT'))), true)
    AND coalesce(list_bool_and(list_transform(bs, lambda e:
          json_type(e) IN ('NULL', 'OBJECT')
          AND coalesce(json_type(e, '$.sellLine'), 'NULL') IN ('NULL', 'OBJECT')
          AND coalesce(json_type(e, '$.sellLine.total'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
          AND coalesce(json_type(e, '$.discountLine'), 'NULL') IN ('NULL', 'OBJECT')
          AND coalesce(json_type(e, '$.discountLine.value'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
          AND coalesce(json_type(e, '$.discountLine.isDiscount'), 'NULL') IN ('NULL', 'BOOLEAN'))), true) AS typed,
    list_filter(list_transform(hs, lambda h: json_extract_string(h, '$.headerData.date')), lambda x: x IS NOT NULL)[1]
      AS first_date
  FROM p),
cf AS (SELECT * FROM landing_files
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at, file_id) = 1),
cr AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM cf),
c AS (SELECT * FROM cr WHERE NOT starts_with(file_name, '.') AND ends_with(lower(file_name), '.csv')
                        AND payload IS NOT NULL AND payload <> ''),
l AS (SELECT file_id, file_path, string_split(payload, chr(10)) AS ls FROM c),
x AS (SELECT file_id, file_path, i - 1 AS line_no, ls[i] AS orig, len(ls) AS n,
             regexp_replace(ls[i], '\r$', '') AS raw
      FROM l, range(1, len(ls) + 1) t(i)),
y AS (SELECT * FROM x WHERE line_no > 0 AND NOT (line_no = n - 1 AND orig = '')),
z AS (SELECT *, regexp_extract_all(raw || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fs FROM y),
u AS (SELECT file_id, file_path, line_no, len(fs) AS nf,
             list_transform(fs, lambda v: nullif(CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                                                      THEN replace(v[2:-2], '""', '"') ELSE v END, '')) AS g
      FROM z),
b AS (SELECT file_id, file_path, line_no, nf, g[1] AS item_name, g[2] AS quantity, g[3] AS price,
             g[4] AS discount_value, g[5] AS discount, g[6] AS time, g[7] AS date FROM u)
SELECT file_id, file_path, NULL::INT AS doc_index, NULL::INT AS line_no, 'empty' AS reason FROM j WHERE coalesce(t, '') = ''
UNION ALL
SELECT file_id, file_path, NULL, NULL, 'corrupt' FROM j WHERE coalesce(t, '') <> '' AND NOT json_valid(t)
UNION ALL
SELECT file_id, file_path, doc_index, NULL, 'bad_type' FROM jt WHERE NOT coalesce(typed, false)
UNION ALL
SELECT file_id, file_path, doc_index, NULL, 'no_date' FROM jt WHERE coalesce(typed, false) AND NOT coalesce(
  regexp_matches(first_date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)$')
  AND try_cast(first_date AS TIMESTAMPTZ) IS NOT NULL, false)
UNION ALL
SELECT file_id, file_path, NULL, NULL, 'empty' FROM cr WHERE NOT starts_with(file_name, '.') AND ends_with(lower(file_name), '.csv')
  AND (payload IS NULL OR payload = '')
UNION ALL
SELECT file_id, file_path, NULL, line_no,
       CASE WHEN nf > 7 THEN 'bad_shape' WHEN NOT ((quantity IS NULL OR regexp_matches(quantity, '^\s*$') OR regexp_matches(quantity, '^\s*[+-]?\d+(\.\d+)?\s*$')) AND (price IS NULL OR regexp_matches(price, '^\s*$') OR regexp_matches(price, '^\s*[+-]?\d+(\.\d+)?\s*$')) AND (discount_value IS NULL OR regexp_matches(discount_value, '^\s*$') OR regexp_matches(discount_value, '^\s*[+-]?\d+(\.\d+)?\s*$'))) THEN 'bad_number' ELSE 'bad_date' END
FROM b
WHERE nf > 7 OR NOT ((quantity IS NULL OR regexp_matches(quantity, '^\s*$') OR regexp_matches(quantity, '^\s*[+-]?\d+(\.\d+)?\s*$')) AND (price IS NULL OR regexp_matches(price, '^\s*$') OR regexp_matches(price, '^\s*[+-]?\d+(\.\d+)?\s*$')) AND (discount_value IS NULL OR regexp_matches(discount_value, '^\s*$') OR regexp_matches(discount_value, '^\s*[+-]?\d+(\.\d+)?\s*$')))
   OR NOT (regexp_matches(coalesce(date, ''), '^\d{4}-\d{2}-\d{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)

),
files AS (SELECT day, fmt, count(*) AS files, count(*) FILTER (WHERE repeat) AS repeats FROM routed GROUP BY ALL),
docs AS (SELECT r.day, r.fmt, count(*) AS documents
         FROM (SELECT file_id FROM sj UNION ALL SELECT file_id FROM sc) a JOIN routed r USING (file_id) GROUP BY ALL),
qs AS (SELECT r.day, r.fmt, count(*) AS quarantined FROM q JOIN routed r USING (file_id) GROUP BY ALL)
SELECT files.day, files.fmt, files, repeats, coalesce(documents, 0) AS documents, coalesce(quarantined, 0) AS quarantined
FROM files LEFT JOIN docs USING (day, fmt) LEFT JOIN qs USING (day, fmt)
