"""The conversation prefix trie against a plain one. All turns are made up for the test."""

import random

from pyspark.sql import functions as F

from tillbook.llm.prefix_trie import ROOT, SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, cost long, depth string"


def _plain(rows, silent=()):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved) per node, and the ends."""
    turns = {c: [] for c in silent}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)

    def below(path):
        return [p for p in members if p[:len(path)] == path]

    def leaf(path):
        return not any(len(p) == len(path) + 1 for p in below(path))

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), sum(len(q) == len(p) + 1 for q in below(p)),
                   sum(map(leaf, below(p))), sum((len(members[q]) - 1) * len(q[-1][1]) for q in below(p) if q)) for p, m in members.items())


def _rows(n, rng):
    out = []
    for conv in range(n):
        for turn in range(rng.choice([1, 2, 4, 30 if conv == 3 else 5])):
            text = "hello" if turn == 0 and conv % 3 else rng.choice(["yes", "no", "", None, "a long answer"])
            out.append((conv, None if rng.random() < 0.05 else turn, rng.choice(["user", None, ""]), text, "n", 1, "d"))
    return [*out, out[0], out[7], (None, 0, "user", "lost", "n", 1, "d")]


def _found(nodes):
    columns = [F.coalesce(c, F.lit(-1)) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_cost")]
    return sorted(map(tuple, nodes.select(*columns).collect()))


def test_equals_a_plain_trie(spark):
    for n, silent in ((300, [1000, -5]), (2, [])):
        rows = _rows(n, random.Random(n)) if n > 2 else [(7, 0, "user", "x" * 300_000, "n", 1, "d"), (4, 0, "user", "x" * 300_000, "n", 1, "d")]
        given = spark.createDataFrame([(c,) for c in [*silent, 4]], "conv_id long") if silent else None
        nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), given)
        assert _found(nodes) == _plain(rows, silent)
        assert ends.count() == ends.select("conv_id").distinct().count() == len({r[0] for r in rows} - {None}) + len(silent)
        assert {r[0] for r in ends.where(F.col("node") == F.lit(ROOT)).select("conv_id").collect()} == set(silent)


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_queue_spills_and_stays_sorted():
    queue, rng, out = SpillingQueue(10), random.Random(1), []
    items = [(rng.randrange(30), rng.randrange(1000)) for _ in range(500)]
    for item in items:
        queue.push(item)
    for key in range(30):
        while item := queue.pop_if((key,)):
            out.append(item)
    assert out == sorted(items)
