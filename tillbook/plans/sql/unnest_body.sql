-- Every body element of the current JSON documents with its position and kind.
WITH cur AS (SELECT * FROM json_receipts
             QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1)
SELECT source_file, doc_index, i - 1 AS line_no,
       CASE WHEN body[i].sellLine IS NOT NULL THEN 'sale'
            WHEN body[i].discountLine IS NOT NULL THEN 'discount' ELSE 'other' END AS kind
FROM cur, range(1, len(coalesce(body, [])) + 1) t(i)
