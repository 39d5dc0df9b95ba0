-- First and last purchase time and cost of each product per store.
WITH h AS (SELECT DISTINCT * FROM ledger_history WHERE item_name IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_name, place
                  ORDER BY purchased_at, source_file, doc_index, line_no) AS f,
               row_number() OVER (PARTITION BY item_name, place
                  ORDER BY purchased_at DESC, source_file DESC, doc_index DESC, line_no DESC) AS l
      FROM h)
SELECT item_name, place, min(purchased_at) AS first_at, max(purchased_at) AS last_at,
       max(cost) FILTER (WHERE f = 1) AS first_cost, max(cost) FILTER (WHERE l = 1) AS last_cost
FROM r GROUP BY ALL
