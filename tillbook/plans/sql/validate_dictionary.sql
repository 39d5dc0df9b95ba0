-- Dictionary problems: blank keywords, empty rules, shared and shadowed keywords.
WITH r AS (SELECT category, coalesce(type, 'Other') AS type, keywords FROM keyword_rules),
el AS (SELECT category, type, unnest(keywords) AS keyword FROM r WHERE len(keywords) > 0),
u AS (SELECT DISTINCT category, type, keyword, lower(keyword) AS lc FROM el
      WHERE keyword IS NOT NULL AND NOT regexp_matches(keyword, '^\s*$')),
shared AS (SELECT lc FROM u GROUP BY lc HAVING count(DISTINCT (category, type)) >= 2)
SELECT DISTINCT 'blank_keyword' AS issue, category, type, keyword, NULL AS other_keyword FROM el
 WHERE keyword IS NULL OR regexp_matches(keyword, '^\s*$')
UNION
SELECT 'empty_rule', category, type, NULL, NULL FROM r WHERE coalesce(len(keywords), 0) = 0
UNION
SELECT 'shared_keyword', category, type, keyword, NULL FROM u WHERE lc IN (SELECT lc FROM shared)
UNION
SELECT 'shadowed_keyword', a.category, a.type, a.keyword, b.keyword FROM u a JOIN u b
  ON a.lc <> b.lc AND contains(a.lc, b.lc) AND NOT (a.category = b.category AND a.type = b.type)
