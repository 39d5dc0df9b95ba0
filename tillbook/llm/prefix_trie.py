"""The trie of conversation prefixes: which openings conversations share, and what caching them would save.

Every different sequence of first turns is a node. Totals over subtrees are found by time-forward processing: nodes are
sorted by reverse level order, and each one sends its totals to its parent through a priority queue, which spills to
disk. A few nodes near the root have very many conversations below them. What hangs from these is cut into shards,
which are worked on in parallel; the totals of the shards' roots are then passed up among those few.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sinks.intermediate import written

ROOT = bytes(16)
#: Messages that a queue holds in memory.
QUEUE_ENTRIES = 200_000
BATCH_ROWS = 5000
_TURNS = "conv_id long, depth long, node binary, parent binary, cost long, last boolean"
_NODE = ["node", "parent", "depth", "conv_id", "n_convs", "saved"]
_TOTALS = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_cost long"


class SpillingQueue:
    """A priority queue of tuples, least first. When memory is full, its entries go to disk as one sorted run."""

    def __init__(self, entries: int = QUEUE_ENTRIES):
        self._entries, self._memory, self._runs = entries, [], []

    @staticmethod
    def _read(run) -> Iterator[tuple]:
        run.seek(0)
        try:
            while True:
                yield from pickle.load(run)
        except EOFError:
            run.close()

    def push(self, item: tuple) -> None:
        heapq.heappush(self._memory, item)
        if len(self._memory) > self._entries:
            self._memory.sort()
            file = tempfile.TemporaryFile()
            for at in range(0, len(self._memory), 1000):
                pickle.dump(self._memory[at:at + 1000], file)
            self._memory = []
            run = self._read(file)
            heapq.heappush(self._runs, (next(run), len(self._runs), id(run), run))

    def pop_if(self, key: tuple) -> tuple | None:
        """The least item if it begins with ``key``."""
        spilled = bool(self._runs) and (not self._memory or self._runs[0][0] < self._memory[0])
        least = self._runs[0][0] if spilled else self._memory[0] if self._memory else None
        if least is None or least[:len(key)] != key:
            return None
        if not spilled:
            return heapq.heappop(self._memory)
        _, number, name, run = self._runs[0]
        following = next(run, None)
        if following is None:
            heapq.heappop(self._runs)
        else:
            heapq.heapreplace(self._runs, (following, number, name, run))
        return least


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH_ROWS:
            yield pd.DataFrame(waiting, columns=columns)
            waiting = []
    if waiting:
        yield pd.DataFrame(waiting, columns=columns)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(",")]


def _with_prefixes(turns: DataFrame, cost: Column) -> DataFrame:
    """One row per turn, with the node it ends in; a node's id is a hash of all turns up to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            before, depth, node = None, 0, ROOT
            for batch in batches:
                for conv_id, turn, price in zip(batch["conv_id"], batch["said"], batch["cost"]):
                    if before is not None:
                        yield (*before, before[0] != conv_id)
                    if before is None or before[0] != conv_id:
                        depth, node = 0, ROOT
                    parent, depth = node, depth + 1
                    node = blake2b(parent + turn, digest_size=16).digest()
                    before = (conv_id, depth, node, parent, price)
            if before is not None:
                yield (*before, True)
        return _frames(rows(), _names(_TURNS))

    ready = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), said.alias("said"), cost.cast("long").alias("cost"))
    return (ready.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "said")
            .mapInPandas(chain, _TURNS))


def _passed_up(nodes: DataFrame) -> DataFrame:
    """Subtree totals of nodes that lie in each task from the deepest level to the highest, each level by node.

    ``sent`` are totals that arrived from outside the task. A node whose ``shard`` is itself sends nothing on.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            queue = SpillingQueue()
            for batch in batches:
                for node, parent, depth, conv_id, n_convs, saved, shard, children, leaves, more in batch.itertuples(index=False, name=None):
                    saved += more
                    while message := queue.pop_if((-depth, node)):
                        children, leaves, saved = children + 1, leaves + message[2], saved + message[3]
                    leaves = leaves or 1
                    if node != shard:
                        queue.push((1 - depth, parent, leaves, saved))
                    yield node, parent, depth, conv_id, n_convs, children, leaves, saved
        return _frames(rows(), _names(_TOTALS))

    none = F.lit(0).cast("long")
    sent = [F.coalesce(c, none).alias(c) if c in nodes.columns else none.alias(c) for c in ("sent_children", "sent_leaves", "sent_saved")]
    return nodes.sortWithinPartitions(F.desc("depth"), "node").select(*_NODE, "shard", *sent).mapInPandas(run, _TOTALS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text; turns stand in the order of ``turn``, null first, then of role and text.
    ``conversations`` (conv_id) also names those without a turn. A null role or text is empty; rows without conv_id
    belong to no conversation. ``cost`` is what it takes to process a turn, by default its code points.

    Nodes: node, parent (ids), depth, conv_id (the least of the conversations that begin with it), parent_conv_id,
    n_convs, n_children, n_leaves (in its subtree) and saved_cost: what the subtree costs less if each node is
    processed once and not for every conversation. conv_id and depth lead back to the turns. Ends: node, conv_id.
    Without conversations both are empty.
    """
    cost = F.length(F.coalesce("text", F.lit(""))) if cost is None else cost
    said = written(_with_prefixes(turns, cost), "trie-turns")
    ends = said.where("last").select("node", "conv_id")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(
            ends.select("conv_id"), "conv_id", "left_anti")
        ends = ends.unionByName(silent.select(F.lit(ROOT).alias("node"), "conv_id"))
    ends = written(ends, "trie-ends")
    saved = (F.col("n_convs") - 1) * F.col("cost")
    nodes = said.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("cost").alias("cost"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("cost"))
    nodes = written(nodes.unionByName(root).withColumn("saved", saved).select(*_NODE), "trie-nodes")

    # Of n turns at most sqrt(n) nodes have more than sqrt(n) conversations: few enough for one task and to broadcast.
    top = F.broadcast(written(nodes.where((F.col("depth") == 0) | (F.col("n_convs") > isqrt(said.count()))), "trie-top"))
    shards = said.join(top.select("node"), "node", "left_anti").groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    low = nodes.join(top.select("node"), "node", "left_anti").join(shards, "conv_id").select(*_NODE, "shard")
    low = written(_passed_up(low.repartition("shard")), "trie-low")
    arrived = low.join(top.select(F.col("node").alias("parent")), "parent").groupBy("parent").agg(
        F.count("*").alias("sent_children"), F.sum("n_leaves").alias("sent_leaves"), F.sum("saved_cost").alias("sent_saved"))
    high = top.join(arrived.withColumnRenamed("parent", "node"), "node", "left").withColumn("shard", F.lit(ROOT))
    high = _passed_up(high.coalesce(1))

    both = low.unionByName(high)
    above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = both.join(above, "parent").unionByName(
        low.join(above, "parent", "left_anti").join(low.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"))
    found = found.unionByName(high.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return found.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_cost"), ends
