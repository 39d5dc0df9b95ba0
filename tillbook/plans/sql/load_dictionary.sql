-- One row per usable keyword of the dictionary.
SELECT DISTINCT category, coalesce(type, 'Other') AS type, keyword, lower(keyword) AS keyword_lc
FROM (SELECT category, type, unnest(keywords) AS keyword FROM keyword_rules)
WHERE keyword IS NOT NULL AND NOT regexp_matches(keyword, '^\s*$')
