-- Per store and purchase day: that day's spend and the spend of that day and the 29 before it.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
d AS (SELECT place, CAST(purchased_at AS DATE) AS day, coalesce(sum(cost), 0) AS day_spend FROM h GROUP BY ALL)
SELECT a.place, a.day, a.day_spend,
       (SELECT coalesce(sum(b.day_spend), 0) FROM d b
         WHERE b.place = a.place AND b.day BETWEEN a.day - INTERVAL 29 DAY AND a.day) AS spend_30d
FROM d a
