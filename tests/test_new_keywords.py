"""Proposed keywords against choosing them one by one."""

import random
import re

from tests.receipts import rules_frame
from tillbook.operators.classify import Dictionary
from tillbook.operators.new_keywords import propose_keywords
from tillbook.sources.dictionary import keyword_rows


def one_by_one(names, keywords):
    """(keyword, new_lines, lines, names, open_left) in the order of choice; ``names`` has one entry per row."""
    lower = [n.lower() for n in names if n is not None]
    matched = {n for n in lower if any(k in n for k in keywords)}
    free = [n for n in names if n is not None and n.lower() not in matched]
    words = {w for n in free for w in re.findall(r"[^\W\d_]{3,}", n.lower()) if not any(w in m for m in matched)}
    left, chosen = list(free), []
    while words:
        best = min(words, key=lambda w: (-sum(w in n.lower() for n in left), -len(w), w))
        new = sum(best in n.lower() for n in left)
        if not new:
            break
        left = [n for n in left if best not in n.lower()]
        held = [n for n in free if best in n.lower()]
        chosen.append((best, new, len(held), len(set(held)), len(left)))
    return chosen


def test_proposals_equal_choosing_one_by_one(spark):
    # Made-up product names.
    draw = random.Random(8)
    words = ["ser", "serek", "żur", "żurek", "Kawa", "kawałki", "bułka", "ab", "1l", "makaron", "sok", "soki", "owoc"]
    names = [" ".join(draw.choices(words, k=draw.randint(1, 3))) for _ in range(150)] + [None, "", "12 34", "SER", "ser", "Mleko soki"] + ["znicz"] * 60
    rows = spark.createDataFrame([(n,) for n in names], "item_name string")
    dictionary = Dictionary(keyword_rows(rules_frame(spark, [("Dairy", "Milk", ["mleko"])])))
    got = [tuple(r)[1:] for r in sorted(propose_keywords(rows, dictionary).collect())]
    assert got == one_by_one(names, ["mleko"]) and len(got) > 3
    assert propose_keywords(rows.limit(0), dictionary).count() == 0
