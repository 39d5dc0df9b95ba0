"""Helpers of the text operations: held-out rows, running totals across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group of a running total is split into, so that one large group fills many tasks.
GROUP_PARTS = 1024
#: A word: a run of anything but the six ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def sampled_share(df: DataFrame, group: str, rows_per_group: int) -> DataFrame:
    """About ``rows_per_group`` rows of each group, chosen by a hash of doc_id: the same rows in each run."""
    counts = {r[0]: r[1] for r in df.groupBy(group).count().collect()}
    share = reduce(lambda c, g: c.when(F.col(group) == F.lit(g), F.lit(rows_per_group / counts[g])), counts, F.when(F.lit(False), 0.0))
    return df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def running_total(df: DataFrame, keys: list[str], order: list[str], amount: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows before this one in its group.

    Rows stand in an order fixed by a hash of ``order``, then by ``order``. Each group is summed in
    ``GROUP_PARTS`` parts, whose totals are then summed in turn, so no task sees a whole group. ``df`` is
    read twice. Null keys form a group of their own.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(GROUP_PARTS)).cast("int")).withColumn("_amount", amount)
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_of")).agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*[f"_{k}" for k in keys]).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_part") == F.col("_of"))
    joined = parts.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0))).join(totals, same)
    return joined.select(*df.columns, (F.col("_inside") + F.col("_before")).alias(name))


def map_with_next(documents: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Hands (doc_id, text, next text) to ``function``, where next is the document with the next lower doc_id.

    The last document's next is the first. ``function`` gets each task's documents one by one and gives rows of
    ``schema``. Texts are shuffled once, into ranges of doc_id; the highest document of a range is also sent to the
    range above, whose lowest needs it. Null texts are empty. Rows that share a doc_id follow each other by text.
    """
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("doc_id").repartitionByRange(tasks, "doc_id")
    tops = np.array(sorted(r[1] for r in ids.groupBy(F.spark_partition_id()).agg(F.max("doc_id")).collect()), np.int64)
    ranges = max(1, len(tops))

    @F.pandas_udf("array<int>")
    def places(doc_ids: pd.Series) -> pd.Series:
        own = np.searchsorted(tops, doc_ids)
        return pd.Series([[k, (k + 1) % ranges] if top else [k] for k, top in zip(own.tolist(), tops[own] == doc_ids)], dtype=object)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        before = None
        for batch in batches:
            for doc_id, text, lent in zip(batch["doc_id"], batch["text"], batch["_lent"]):
                if before is not None:
                    yield (*before, text)
                before = None if lent else (doc_id, text)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        names = [c.split()[0] for c in schema.split(",")]
        for row in function(pairs(batches)):
            rows.append(row)
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    sent = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), places("doc_id").alias("_places"))
            .select("doc_id", "text", F.posexplode("_places").alias("_lent", "_place")).withColumn("_lent", F.col("_lent") > 0))
    return (sent.repartitionById(ranges, "_place").sortWithinPartitions("_lent", F.desc("doc_id"), "text")
            .mapInPandas(run, schema))
