"""Keyword matching against a plain search, with large dictionaries and very frequent names."""

import random

from pyspark.sql import functions as F

from tests.receipts import rules_frame
from tillbook.operators.classify import Dictionary, all_matches, best_match, classify_all, classify_best, keyword_automaton
from tillbook.sources.dictionary import keyword_rows


def plain_matches(name, rows):
    """(position, -length, category, type, keyword) of every keyword in a name, best first."""
    lower = (name or "").lower()
    return sorted((lower.find(k.lower()), -len(k), c, t, k) for c, t, k in rows if k.lower() in lower)


def test_matching_equals_a_plain_search():
    draw = random.Random(5)
    for _ in range(500):
        keywords = ["".join(draw.choices("aąb ", k=draw.randint(1, 4))) for _ in range(draw.randint(1, 12))]
        name = "".join(draw.choices("aąb ", k=draw.randint(0, 12)))
        automaton = keyword_automaton(keywords)
        hits = [i for i, k in enumerate(keywords) if k in name]
        assert all_matches(automaton, name) == hits
        assert best_match(automaton, name) == min(hits, key=lambda i: (name.find(keywords[i]), -len(keywords[i]), i), default=None)


def test_thousands_of_keywords_and_one_very_frequent_name(spark):
    # Made-up keywords and product names.
    draw = random.Random(3)
    syllables = ["ma", "Ło", "ser", "ki", "jo", "gu", "rt", "żu", "re", "k"]
    words = sorted({"".join(draw.choices(syllables, k=draw.randint(2, 4))) for _ in range(4000)})
    rules = [(f"c{i % 40}", f"t{i % 7}" if i % 5 else None, [w, None, " "]) for i, w in enumerate(words)]
    rules += [("zz", "late", ["bag"]), ("aa", "early", ["Bag"]), ("mm", "quote", ["it's", "back\\slash"])]
    rows = [(c, t or "Other", w[0]) for c, t, w in rules] + [("mm", "quote", "back\\slash")]
    assert len(rows) > 2000
    names = ["BAG small", None, "", "nothing", "IT'S 1l", "a back\\slash", "x" * 70000 + " bag"]
    names += [" ".join(draw.choices(words, k=3)).upper() for _ in range(40)]
    lines = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    lines = lines.union(spark.range(20000).select(F.lit(0).alias("id"), F.lit("BAG small").alias("name")))
    dictionary = Dictionary(keyword_rows(rules_frame(spark, rules)))

    best = {(r.id, r.category, r.type, r.keyword): r["count"] for r in
            classify_best(lines, dictionary).groupBy("id", "category", "type", "keyword").count().collect()}
    expected = {}
    for i, name in enumerate(names):
        found = plain_matches(name, rows)
        expected[(i, *(found[0][2:] if found else ("Other", "Other", None)))] = 20001 if i == 0 else 1
    assert best == expected

    every = classify_all(lines.distinct(), dictionary).groupBy("id").agg(F.collect_list(F.struct("category", "type", "keyword")).alias("k"))
    for r in every.collect():
        plain = [m[2:] for m in plain_matches(names[r.id], rows)] or [("Other", "Other", None)]
        assert sorted(map(tuple, r.k), key=str) == sorted(set(plain), key=str)


def test_a_filter_on_the_class_does_not_match_names_twice(spark):
    dictionary = Dictionary(keyword_rows(rules_frame(spark, [("Dairy", "Milk", ["milk"])])))
    lines = spark.createDataFrame([("Milk 1l",), ("bread",)], "name string")
    other = classify_best(lines, dictionary).where("category = 'Other'")
    assert [r.name for r in other.collect()] == ["bread"]
    assert other._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
