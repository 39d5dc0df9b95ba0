-- Every discount line of the current JSON documents and whether it applies to the sale before it.
WITH cur AS (SELECT * FROM json_receipts
             QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1),
e AS (SELECT source_file, doc_index, i - 1 AS line_no, body[i] AS x,
             CASE WHEN i > 1 THEN body[i - 1] END AS prv
      FROM cur, range(1, len(coalesce(body, [])) + 1) t(i))
SELECT source_file, doc_index, line_no, x.discountLine.value AS value, x.discountLine.isDiscount AS is_discount,
       coalesce(prv.sellLine IS NOT NULL, false) AS attached,
       coalesce(prv.sellLine IS NOT NULL, false) AND x.discountLine.isDiscount IS NOT NULL AS applied,
       CASE WHEN prv.sellLine IS NOT NULL THEN line_no - 1 END AS sale_line_no
FROM e WHERE x.sellLine IS NULL AND x.discountLine IS NOT NULL
