"""Phrase mining against plain counting. All texts are made up for the test, but for one table of the test data."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tillbook.llm.collocations import collocations


def _plain(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if often[p[i:i + k]] <= a}
        found = []
        for p, a in often.items():
            if p not in held:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)


def test_equals_plain_counting(spark):
    rng = random.Random(6)
    idioms = ["once upon a time", "By and large", "à propos de Rien", "New York", "a a a a a a"]
    rows = [(None, "en"), ("", None), (" ,. \n", "en"), ("x", None), ("the same words " * 20_000, "de")]
    for _ in range(900):
        words = [rng.choice(idioms) if rng.random() < 0.2 else rng.choice("abcdefghij") + rng.choice(["", "é", "\x1c"]) for _ in range(rng.randint(1, 60))]
        rows.append(("".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ". ", "\n"]) for w in words), rng.choice(["en", "fr", None])))
    rows.append(rows[-1])
    frame = spark.createDataFrame([(*r, 1, "p") for r in rows], "text string, lang string, n long, phrase string").repartition(4)
    for least, best in ((20, 2000), (60, 7)):
        assert sorted(map(tuple, collocations(frame, least, best).collect())) == _plain(rows, least, best)
    assert collocations(frame, 10**9).count() == collocations(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_plain_counting_of_documents(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    found = sorted(map(tuple, collocations(docs).collect()))
    assert found == _plain([tuple(r) for r in docs.select("text", "lang").collect()], 100, 2000) and found
