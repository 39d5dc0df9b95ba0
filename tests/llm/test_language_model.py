"""Language-model scores against a plain model. All texts are made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm import language_model
from tillbook.llm.elias_fano import Monotone
from tillbook.llm.language_model import DISCOUNT, score_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _tokens(text):
    return [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def _plain(texts, known, coded_words):
    """(n_tokens, n_known, base, score) of each text, by the same rules with dictionaries."""
    counts = Counter(w for t, k in zip(texts, known) if k for w in _tokens(t))
    n, v = sum(counts.values()), len(counts)
    coded = {w for w, c in counts.items() if w is None or c >= coded_words}
    rare_mass = sum(c + 0.5 for w, c in counts.items() if w not in coded) + 0.5
    share = lambda w: ((counts[w] + 0.5) if w in coded else rare_mass) / (n + 0.5 * (v + 1))
    seen = defaultdict(Counter)

    def trigrams(text):
        code = ["<s>", "<s>", *(w if w in coded else "<rare>" for w in _tokens(text))]
        return zip(code, code[1:], code[2:])

    for text, k in zip(texts, known):
        for a, b, c in trigrams(text) if k else ():
            seen[b,][c] += 1
            seen[a, b][c] += 1

    def odds(history, w):
        if not history:
            return share(w)
        total, less = sum(seen[history].values()), odds(history[1:], w)
        if not total:
            return less
        return max(0, seen[history][w] - DISCOUNT) / total + DISCOUNT * len(seen[history]) / total * less

    for text in texts:
        words = _tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        rare = sum(math.log10((counts[w] + 0.5) / rare_mass) for w in words if w not in coded)
        yield len(words), sum(w in counts for w in words), base, rare + sum(math.log10(odds((a, b), w)) for a, b, w in trigrams(text))


def _texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(900)]
    start = lambda: rng.randrange(900)
    texts = [None, "", " \n\t", "End", "x " * 70_000, "É é \x1c A a"]
    for _ in range(300):
        at = start()
        texts.append(" ".join(words[(at := start() if rng.random() < 0.4 else at + 1) % 900] for _ in range(rng.randint(1, 80))))
    return [*texts, texts[9], texts[9]]


@pytest.mark.parametrize("shard_events", [2_000_000, 5000])
def test_scores_equal_a_plain_model(spark, monkeypatch, shard_events):
    texts, monkey = _texts(), monkeypatch.setattr
    known = [i % 5 != 1 for i in range(len(texts))]
    counts = Counter(w for t, k in zip(texts, known) if k for w in _tokens(t))
    least = 8
    monkey(language_model, "CODED_WORDS", sum(c >= least or w is None for w, c in counts.items()))
    monkey(language_model, "SHARD_EVENTS", shard_events)
    frame = spark.createDataFrame([(i, t, k, 0.5) for i, (t, k) in enumerate(zip(texts, known))], "doc_id long, text string, k boolean, score double")
    found = score_documents(frame.repartition(3), F.col("k")).orderBy("doc_id").collect()
    for (n, seen, base, score), row in zip(_plain(texts, known, least), found, strict=True):
        assert (row["n_tokens"], row["n_known"]) == (n, seen)
        assert row["base_score"] == pytest.approx(base, abs=1e-6) and row["score"] == pytest.approx(score, abs=0.0003 * n + 1e-9)


def test_odds_sum_to_one():
    words = language_model.Words(np.sort(np.arange(5, 15, dtype=np.uint64)), np.arange(10), np.arange(1, 11), 70, 14)
    rng = np.random.default_rng(2)
    keys, counts = np.unique((rng.integers(0, 4, 300) << 48 | rng.integers(0, 4, 300) << 16 | rng.integers(0, 10, 300)).astype(np.uint64), return_counts=True)
    trie = language_model.Trie({k: v for k, v in language_model.trie_arrays(keys, counts, words).items()}, words)
    for context in range(5):
        for first in range(6):
            asked = [context << 48 | first << 16 | w for w in (*range(10), language_model.RARE)]
            assert (10 ** (-trie.steps(np.array(asked, np.uint64)) / language_model.STEPS)).sum() == pytest.approx(1, abs=0.001)


def test_nothing_to_learn_from_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (None, "c")], "doc_id long, text string")
    found = score_documents(frame, F.lit(None).cast("boolean")).collect()
    assert sorted(r["doc_id"] or 0 for r in found) == [0, 1, 1, 2] and all(r["n_known"] == 0 and r["score"] == r["base_score"] == 0 for r in found)
    assert score_documents(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("n, below", [(0, 1), (1, 10**9), (5, 3), (1000, 10**6), (70_000, 140_000), (50_000, 10**10)])
def test_elias_fano_finds_what_it_holds(n, below):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, below, n))
    held, asked = Monotone.of(values), np.concatenate((values, rng.integers(-2, below + 5, 3000)))
    assert (held[np.arange(n)] == values).all()
    at = np.searchsorted(values, asked)
    there = np.append(values, -9)[at] == asked
    assert (held.find(asked) == np.where(there, at, -1)).all()
