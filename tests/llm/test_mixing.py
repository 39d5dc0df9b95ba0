"""Targets of the source mix against a plain version, and how shards draw their sources. All sizes are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tillbook.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares all sizes by weight; what a source cannot take goes to the others, until none is over its limit."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, free = {}, set(sizes)
    while free:
        left = sum(sizes.values()) - sum(full.values())
        target = {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return full | target
        full |= {s: most * sizes[s] for s in over}
        free -= over
    return full


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 500, "c": 900, "d": 40, None: 300}, {"a": 100, "b": 100, "c": 100}, {"a": 0, "b": 7}, {None: 12}, {"b": 1, "a": 1, "c": 10_000, "é": 5}])
def test_targets_equal_a_plain_version(spark, sizes):
    sized = spark.createDataFrame([(s, n) for s, n in sizes.items()] + [(s, 0) for s in sizes], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_shards_draw_their_sources_and_meet_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 1024)
    words = {0: 6_000_000, 1: 3_000_000, 2: 30_000, 3: 200}
    target = {0: 5_000_000.0, 1: 4_000_000.0, 2: 30_000.0, 3: 600.0}
    sources = spark.createDataFrame([(n, words[n], target[n]) for n in words], "source_no long, source_size long, target double")
    draws = []
    for seed in (1, 2):
        rows = mixing.shard_counts(sources, seed).collect()
        last = max(r.shard for r in rows)
        counts = {(r.shard, r.source_no): r["_count"] for r in rows}
        for n in words:
            slots = target[n] / words[n] * -(-words[n] // mixing.BLOCK_WORDS)
            assert abs(sum(c for (_, s), c in counts.items() if s == n) - slots) <= 1
        for shard in range(last + 1):
            assert [r.slot for r in sorted(rows, key=lambda r: r.source_no) if r.shard == shard][0] == 0
            assert shard == last or sum(c for (s, _), c in counts.items() if s == shard) <= 1024
        draws.append([counts[shard, 0] for shard in range(last)])
    assert draws[0] != draws[1]
    # 1024 slots, each for this source with probability p: a variance of 1024 p (1 - p), about 253
    for draw in draws:
        mean = sum(draw) / len(draw)
        assert 253 / 2 < sum((d - mean) ** 2 for d in draw) / (len(draw) - 1) < 253 * 2
    again = mixing.shard_counts(sources, 2).agg(F.sum(F.hash("shard", "slot", "source_no", "_count"))).first()
    assert again == mixing.shard_counts(sources, 2).agg(F.sum(F.hash("shard", "slot", "source_no", "_count"))).first()
