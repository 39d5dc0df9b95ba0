-- Pairs of product types bought together on at least 50 receipts.
WITH h AS (SELECT DISTINCT * FROM ledger_history),
b AS (SELECT DISTINCT source_file, doc_index, coalesce(category, 'Other') AS c, coalesce(type, 'Other') AS t FROM h),
b2 AS (SELECT * FROM b WHERE NOT (c = 'Other' AND t = 'Other')),
n AS (SELECT c, t, count(*) AS n FROM b2 GROUP BY ALL),
pr AS (SELECT x.c AS ca, x.t AS ta, y.c AS cb, y.t AS tb, count(*) AS together
       FROM b2 x JOIN b2 y ON x.source_file = y.source_file AND x.doc_index = y.doc_index AND (x.c, x.t) < (y.c, y.t)
       GROUP BY ALL HAVING count(*) >= 50)
SELECT ca AS category_a, ta AS type_a, cb AS category_b, tb AS type_b, together, na.n AS count_a, nb.n AS count_b,
       together / na.n AS confidence_ab, together / nb.n AS confidence_ba
FROM pr JOIN n na ON na.c = ca AND na.t = ta JOIN n nb ON nb.c = cb AND nb.t = tb
