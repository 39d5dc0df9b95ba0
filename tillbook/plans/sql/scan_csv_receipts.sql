-- Accepted CSV receipt lines of landing files (first delivery of each path), fields bound by position.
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
