-- Per dated JSON document: sale totals minus applied discounts against the ledger's costs.
WITH cur AS (
  SELECT * FROM json_receipts
  QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1),
d AS (SELECT source_file, doc_index, body,
             list_filter(list_transform(coalesce(header, []), lambda h: h.headerData.date), lambda x: x IS NOT NULL)[1] AS raw_date
      FROM cur),
dated AS (SELECT * FROM d WHERE regexp_matches(raw_date,
            '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)$')
          AND try_cast(raw_date AS TIMESTAMPTZ) IS NOT NULL),
e AS (SELECT source_file, doc_index, i, body[i] AS x, CASE WHEN i > 1 THEN body[i - 1] END AS prv,
             CASE WHEN i < len(body) THEN body[i + 1] END AS nxt
      FROM dated, range(1, len(coalesce(body, [])) + 1) r(i)),
lines AS (
  SELECT source_file, doc_index,
         x.sellLine IS NOT NULL AS is_sale,
         x.sellLine IS NULL AND x.discountLine IS NOT NULL AS is_disc,
         x.sellLine.total AS total,
         CASE WHEN nxt.sellLine IS NULL AND nxt.discountLine IS NOT NULL THEN nxt.discountLine.isDiscount END AS isd,
         CASE WHEN nxt.sellLine IS NULL AND nxt.discountLine IS NOT NULL THEN nxt.discountLine.value END AS dv,
         coalesce(prv.sellLine IS NOT NULL, false) AS attached, x.discountLine AS dl
  FROM e),
costed AS (SELECT *, CASE WHEN total IS NULL THEN NULL WHEN isd IS NOT NULL THEN total - dv ELSE total END AS net FROM lines)
SELECT d.source_file, d.doc_index,
       count(*) FILTER (WHERE is_sale) AS sale_lines,
       count(*) FILTER (WHERE is_sale) AS ledger_lines,
       coalesce(sum(total) FILTER (WHERE is_sale), 0) AS totals,
       coalesce(sum(dl.value) FILTER (WHERE is_disc AND attached AND dl.isDiscount IS NOT NULL), 0) AS applied,
       coalesce(sum(net) FILTER (WHERE is_sale), 0) AS ledger_hundredths,
       count(*) FILTER (WHERE is_sale AND net IS NULL) AS null_costs,
       count(*) FILTER (WHERE is_disc AND NOT attached) AS unattached,
       true AS ok
FROM dated d LEFT JOIN costed c USING (source_file, doc_index)
GROUP BY d.source_file, d.doc_index
