-- Purchase time of each current JSON document from its first header date, in the store's zone.
WITH cur AS (
  SELECT * FROM json_receipts
  QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1),
prof AS (SELECT * FROM store_profiles WHERE fmt = 'json'),
d AS (SELECT source_file, doc_index,
             list_filter(list_transform(coalesce(header, []), lambda h: h.headerData.date), lambda x: x IS NOT NULL)[1]
             AS raw_date FROM cur),
t AS (SELECT d.*, timezone(p.tz, CASE WHEN regexp_matches(raw_date,
             '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)$')
             THEN try_cast(raw_date AS TIMESTAMPTZ) END) AS purchased_at FROM d, prof p)
SELECT source_file, doc_index, raw_date, purchased_at, strftime(purchased_at, '%m/%d/%Y') AS date_text,
       strftime(purchased_at, '%H:%M') AS time_text FROM t
