-- Cost of one unit of every product type ever priced at a store, by month, with missing prices taken from the nearest
-- earlier month, else the nearest later one.
WITH priced AS (
    SELECT place, strftime(purchased_at, '%Y-%m') AS month,
           (coalesce(category, 'Other'), coalesce(type, 'Other'), coalesce(mass_kg > 0, false)) AS item,
           CASE WHEN mass_kg > 0 THEN cost::DOUBLE / mass_kg::DOUBLE WHEN amount_ps > 0 THEN cost::DOUBLE / amount_ps END AS price
    FROM (SELECT DISTINCT * FROM ledger_history)
    WHERE coalesce(category, 'Other') != 'Other' OR coalesce(type, 'Other') != 'Other'),
medians AS (SELECT place, item, month, median(price) AS price FROM priced WHERE price IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT * FROM (SELECT DISTINCT place, month FROM medians) JOIN (SELECT DISTINCT place, item FROM medians) USING (place)),
costs AS (
    SELECT g.place, g.month, count(*) AS items, sum(coalesce(
        (SELECT arg_max(m.price, m.month) FROM medians m WHERE m.place = g.place AND m.item = g.item AND m.month <= g.month),
        (SELECT arg_min(m.price, m.month) FROM medians m WHERE m.place = g.place AND m.item = g.item AND m.month > g.month))) AS basket_cost
    FROM grid g GROUP BY ALL)
SELECT *, 100 * basket_cost / nullif(first(basket_cost) OVER (PARTITION BY place ORDER BY month), 0) AS price_index FROM costs
