-- Runs of neighbouring sale lines of one receipt with equal name and total.
WITH documents AS (
    SELECT source_file, doc_index, arg_max(body, received_at) AS body FROM json_receipts GROUP BY ALL),
elements AS (
    SELECT source_file, doc_index, unnest(body) AS e, generate_subscripts(body, 1) - 1 AS line_no FROM documents),
sales AS (
    SELECT 'json' AS fmt, source_file, doc_index, line_no, e.sellLine.name AS item_name, (e.sellLine.total / 100.0)::DECIMAL(18,2) AS total
    FROM elements WHERE e.sellLine IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'csv', source_file, 0, line_no, item_name,
           CASE WHEN regexp_full_match(price, '\s*[+-]?\d+(\.\d+)?\s*') THEN round(trim(price)::DECIMAL(28,8), 2) END
    FROM csv_receipt_lines
    WHERE (source_file, received_at) IN (SELECT (source_file, max(received_at)) FROM csv_receipt_lines GROUP BY source_file)),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY fmt, source_file, doc_index ORDER BY line_no) AS nth FROM sales),
runs AS (  -- neighbours in place and in rank among their equals keep the same difference
    SELECT *, nth - row_number() OVER (PARTITION BY fmt, source_file, doc_index, item_name, total ORDER BY line_no) AS run
    FROM placed WHERE item_name IS NOT NULL AND total IS NOT NULL)
SELECT fmt, source_file, doc_index, min(line_no) AS first_line_no, max(line_no) AS last_line_no, item_name, total,
       count(*) AS scans, total * (count(*) - 1) AS extra_cost
FROM runs GROUP BY fmt, source_file, doc_index, item_name, total, run HAVING count(*) > 1
