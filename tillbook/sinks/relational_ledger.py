"""The ledger as linked tables: stores, receipts, products and classes, and the purchases that refer to them by key.

A value gets its key when it is first stored and keeps it. Keys are numbered within buckets of values, so they are given out
by many tasks at once, and two values never share one. One writer at a time is assumed. A run that stops half-way may leave
values that no purchase refers to yet; the next run uses them, and adds the purchases that are missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas as S
from tillbook.sinks.intermediate import written
from tillbook.sources.tables import read_if_present

#: Each table's key and the ledger columns that it holds.
LINKED = {
    "stores": ("store_key", ["place"]),
    "receipts": ("receipt_key", S.RECEIPT_KEY),
    "products": ("product_key", ["item_name"]),
    "classes": ("class_key", ["category", "type"]),
}
KEYS = [key for key, _ in LINKED.values()]
BUCKETS = 4096

_FIELDS = {f.name: f for f in S.LEDGER_HISTORY.fields}
_OWN = [f for f in S.LEDGER_HISTORY.fields if not any(f.name in columns for _, columns in LINKED.values())]
_PURCHASES = T.StructType([T.StructField(key, T.LongType()) for key in KEYS] + _OWN)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One of the five tables; it is empty before the first run."""
    if table == "purchases":
        return read_if_present(spark, f"{path}/purchases", _PURCHASES)
    key, columns = LINKED[table]
    return read_if_present(spark, f"{path}/{table}", T.StructType([T.StructField(key, T.LongType()), *[_FIELDS[c] for c in columns]]))


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def _add_values(spark: SparkSession, path: str, table: str, rows: DataFrame) -> None:
    """Gives keys to the values of ``rows`` that the table does not have yet."""
    key, columns = LINKED[table]
    known = read_table(spark, path, table)
    found = rows.select(*columns).distinct()
    if table == "products":
        found = found.where("item_name is not null")
    new = found.join(known, _same(found, known, columns), "left_anti").withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)))
    # at most one row per bucket
    used = known.groupBy(F.pmod(key, F.lit(BUCKETS)).alias("_bucket")).agg(F.max(key).alias("_last"))
    number = F.row_number().over(Window.partitionBy("_bucket").orderBy(*columns))
    keyed = (new.withColumn("_number", number).join(F.broadcast(used), "_bucket", "left")
             .select((F.coalesce("_last", F.col("_bucket") - BUCKETS) + F.col("_number") * BUCKETS).alias(key), *columns))
    # written apart first, since the table that is read here is the one that grows
    written(keyed, f"new-{table}").write.mode("append").parquet(f"{path}/{table}")


def add(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Stores ledger rows (with load_id and loaded_at) that are not stored yet; rows that repeat exactly count once."""
    rows = written(rows.select(*_FIELDS).distinct(), "new-purchases")
    for table in LINKED:
        _add_values(spark, path, table, rows)
    linked = rows
    for table, (key, columns) in LINKED.items():
        values = read_table(spark, path, table)
        linked = linked.join(values, _same(linked, values, columns), "left").drop(*[values[c] for c in columns])
    # rows of other loads cannot repeat these, and files of other loads are skipped by their statistics
    first, last = rows.agg(F.min("load_id"), F.max("load_id")).first()
    stored = read_table(spark, path, "purchases").where(F.col("load_id").isNull() | F.col("load_id").between(first, last))
    new = linked.select(*_PURCHASES.names).subtract(stored)
    written(new, "linked-purchases").write.mode("append").parquet(f"{path}/purchases")


def read(spark: SparkSession, path: str) -> DataFrame:
    """All purchases with the values behind their keys, in the ledger's columns."""
    rows = read_table(spark, path, "purchases")
    for table, (key, _) in LINKED.items():
        rows = rows.join(read_table(spark, path, table), key, "left")
    return rows.select(*KEYS, *_FIELDS)
