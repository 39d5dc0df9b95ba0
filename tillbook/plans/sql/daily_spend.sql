-- Spend and receipts per day and store, zero on days without purchases inside the covered span.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
d AS (SELECT CAST(purchased_at AS DATE) AS day, place, sum(cost) AS spend,
             count(DISTINCT (source_file, doc_index)) AS receipts FROM h GROUP BY ALL),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
grid AS (SELECT day, place FROM cal, (SELECT DISTINCT place FROM d))
SELECT g.day, g.place, coalesce(d.spend, 0) AS spend, coalesce(d.receipts, 0) AS receipts
FROM grid g LEFT JOIN d USING (day, place)
