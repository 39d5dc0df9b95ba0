-- The current delivery of each JSON document with its body element count.
SELECT source_file, doc_index, received_at, coalesce(len(body), 0) AS n_body FROM json_receipts
QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1
