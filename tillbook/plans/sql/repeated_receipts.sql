-- Deliveries whose whole content an earlier delivery already had.
WITH documents AS (
    SELECT DISTINCT source_file, doc_index, received_at, body,
           list_filter(list_transform(header, lambda h: h.headerData.date), lambda d: d IS NOT NULL)[1] AS date_text
    FROM json_receipts),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)')
              THEN try_cast(date_text AS TIMESTAMPTZ) END AS bought_at
    FROM documents),
lines AS (
    SELECT DISTINCT source_file, received_at, line_no, item_name, quantity, price, discount_value, discount, time, date FROM csv_receipt_lines),
files AS (
    SELECT source_file, received_at, list((line_no, item_name, quantity, price, discount_value, discount, time, date) ORDER BY line_no) AS lines
    FROM lines GROUP BY ALL
    HAVING bool_or(regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) IS NOT NULL)),
contents AS (
    SELECT 'json' AS fmt, source_file, doc_index, received_at, md5(bought_at::VARCHAR || body::VARCHAR) AS content
    FROM dated WHERE bought_at IS NOT NULL AND len(list_filter(body, lambda e: e.sellLine IS NOT NULL)) > 0
    UNION ALL
    SELECT 'csv', source_file, 0, received_at, md5(lines::VARCHAR) FROM files),
ranked AS (
    SELECT *, row_number() OVER w AS n, first(source_file) OVER w AS original_source_file, first(doc_index) OVER w AS original_doc_index,
           first(received_at) OVER w AS original_received_at
    FROM contents WINDOW w AS (PARTITION BY fmt, content ORDER BY received_at, source_file, doc_index))
SELECT fmt, source_file, doc_index, received_at, original_source_file, original_doc_index, original_received_at,
       source_file != original_source_file AS renamed
FROM ranked WHERE n > 1
