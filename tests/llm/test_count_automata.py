"""Automata of phrase counts against dictionaries. All words are made up for the test."""

from collections import Counter

import numpy as np

from tillbook.llm import count_automata as A


def _case(seed, n=400, kinds=6):
    rng = np.random.default_rng(seed)
    words = rng.integers(1, 1 + kinds, n).astype(np.uint64) << np.uint64(60)
    lengths = np.minimum(rng.integers(0, 6, n), n - np.arange(n))
    plain = Counter(tuple(words[i:i + k].tolist()) for i in range(n) for k in range(1, lengths[i] + 1))
    return A.counted(words, lengths), plain


def _listed(levels):
    return {tuple(w): c for rows, counts in A.phrases(levels) for w, c in zip(rows.tolist(), counts.tolist())}


def test_automata_keep_sum_and_find_counts():
    (one, a), (two, b), (none, _) = _case(1), _case(2, 900), _case(3, 0)
    assert _listed(one) == a and none == []
    packed = [A.CountAutomaton.from_bytes(A.minimal(levels).to_bytes()) for levels in (one, none, two)]
    both = A.united(packed)
    assert _listed(both) == a + b
    often = {p: c for p, c in (a + b).items() if c >= 20}
    assert _listed(A.frequent(both, 20)) == often
    machine = A.minimal(both)
    asked = [*(a + b), (5 << 60,) * 5, (77,)]
    rows = np.zeros((len(asked), 5), np.uint64)
    for i, p in enumerate(asked):
        rows[i, :len(p)] = p
    assert A.composed(rows, machine).tolist() == [(a + b)[p] for p in asked]
    assert A.composed(rows, packed[1]).tolist() == [0] * len(asked)


def test_equal_continuations_are_one_state():
    words = np.array([1, 9, 2, 9, 3, 9], np.uint64)
    machine = A.minimal(A.counted(words, np.array([2, 0, 2, 0, 2, 0])))
    assert len(machine.starts) == 3 and len(machine.words) == 4
