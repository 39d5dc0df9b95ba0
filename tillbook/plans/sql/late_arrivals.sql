-- Current JSON documents received more than 7 days after the purchase instant.
WITH cur AS (
  SELECT * FROM json_receipts
  QUALIFY row_number() OVER (PARTITION BY source_file, doc_index ORDER BY received_at DESC) = 1),
prof AS (SELECT * FROM store_profiles WHERE fmt = 'json'),
d AS (SELECT source_file, doc_index, received_at,
             list_filter(list_transform(coalesce(header, []), lambda h: h.headerData.date), lambda x: x IS NOT NULL)[1]
             AS raw_date FROM cur),
t AS (SELECT d.*, p.tz, CASE WHEN regexp_matches(raw_date,
             '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)$')
             THEN try_cast(raw_date AS TIMESTAMPTZ) END AS instant FROM d, prof p)
SELECT source_file, doc_index, timezone(tz, instant) AS purchased_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(instant)) / 86400000000) AS INT) AS lag_days,
       strftime(timezone(tz, instant), '%Y-%m') AS purchase_month, strftime(timezone(tz, received_at), '%Y-%m') AS received_month
FROM t WHERE instant IS NOT NULL AND epoch_us(received_at) - epoch_us(instant) > 7 * 86400000000
