-- Latest arrival, number of arrivals and content change per JSON document and CSV file.
WITH j AS (
  SELECT 'json' AS fmt, source_file, doc_index, max(received_at) AS received_at,
         count(DISTINCT received_at) AS deliveries,
         count(DISTINCT md5(CAST(to_json(struct_pack(h := header, b := body)) AS VARCHAR))) > 1 AS changed
  FROM json_receipts GROUP BY source_file, doc_index),
lines AS (SELECT DISTINCT source_file, received_at, line_no, item_name, quantity, price, discount_value, discount, time, date
          FROM csv_receipt_lines),
sets AS (SELECT source_file, received_at,
                list_sort(list(md5(CAST(to_json(struct_pack(n := line_no, a := item_name, b := quantity, c := price,
                      d := discount_value, e := discount, f := time, g := date)) AS VARCHAR)))) AS fp
         FROM lines GROUP BY ALL),
c AS (SELECT 'csv' AS fmt, source_file, 0 AS doc_index, max(received_at) AS received_at, count(*) AS deliveries,
             count(DISTINCT fp) > 1 AS changed FROM sets GROUP BY source_file)
SELECT * FROM j UNION ALL SELECT * FROM c
