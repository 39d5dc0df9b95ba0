-- Each sale line of the current JSON documents with the discount line directly after it.
WITH cur AS (SELECT * FROM json_receipts
             QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1),
e AS (SELECT source_file, doc_index, i - 1 AS line_no, body[i] AS x,
             CASE WHEN i < len(body) THEN body[i + 1] END AS nxt
      FROM cur, range(1, len(coalesce(body, [])) + 1) t(i))
SELECT source_file, doc_index, line_no, x.sellLine.name AS name, x.sellLine.total AS total,
       CASE WHEN nxt.sellLine IS NULL AND nxt.discountLine IS NOT NULL THEN nxt.discountLine.value END AS discount_value,
       CASE WHEN nxt.sellLine IS NULL AND nxt.discountLine IS NOT NULL THEN nxt.discountLine.isDiscount END AS is_discount
FROM e WHERE x.sellLine IS NOT NULL
