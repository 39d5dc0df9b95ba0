"""The cumulative ledger: Parquet rows partitioned by purchase month and version.

A rewrite of a month writes its new rows beside the old ones, under a new version, and then publishes that version by
adding one small file to the list of published versions. Readers use published versions only, so a rewrite that stops
half-way changes nothing, and an emptied month needs no files. Months that were never rewritten have version 0.

Every function takes an optional ``base``: ledger rows stored elsewhere, which are read where they lie and never copied.
They count as version 0 of their months. One writer at a time is assumed.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas as S
from tillbook.functions.dates import month_text
from tillbook.sinks.intermediate import written
from tillbook.sources.tables import read_if_present

MONTH = "purchase_month"
VERSION = "version"
#: Rows that a compacted month has in one file, about.
FILE_ROWS = 1_000_000
STORED_COLUMNS = S.LEDGER_COLUMNS + S.LOAD_COLUMNS
_PUBLISHED = T.StructType([T.StructField(MONTH, T.StringType()), T.StructField(VERSION, T.LongType())])


def new_load_id() -> int:
    return time.time_ns() // 1000


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, month_text(F.col("purchased_at")))


def _stored(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in S.LEDGER_HISTORY.fields])


def _rows_path(path: str) -> str:
    return f"{path.rstrip('/')}/rows"


def _published_path(path: str) -> str:
    return f"{path.rstrip('/')}/published"


def _month_key() -> Column:
    return F.coalesce(F.col(MONTH), F.lit(""))


def _current_version(spark: SparkSession, path: str) -> Column:
    """The published version of a row's month. At most one entry per month reaches the Spark driver."""
    published = read_if_present(spark, _published_path(path), _PUBLISHED).groupBy(_month_key().alias(MONTH)).agg(F.max(VERSION))
    entries = [F.lit(value) for month, version in sorted(published.collect()) for value in (month, version)]
    if not entries:
        return F.lit(0).cast("bigint")
    return F.coalesce(F.try_element_at(F.create_map(*entries), _month_key()), F.lit(0)).cast("bigint")


def read(spark: SparkSession, path: str, base: DataFrame | None = None) -> DataFrame:
    """All current rows, with their purchase_month."""
    current = _current_version(spark, path)
    rows = _current_rows(spark, path, current).drop(VERSION)
    if base is None:
        return rows
    return _with_month(_stored(base)).where(current == 0).unionByName(rows)


def _current_rows(spark: SparkSession, path: str, current: Column | None = None) -> DataFrame:
    schema = T.StructType(S.LEDGER_HISTORY.fields + [T.StructField(MONTH, T.StringType()), T.StructField(VERSION, T.LongType())])
    return read_if_present(spark, _rows_path(path), schema).where(
        F.col(VERSION) == (_current_version(spark, path) if current is None else current))


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """How many rows each month has, and how many files a reader of it opens: purchase_month, rows, files."""
    rows = _current_rows(spark, path)
    if not rows.inputFiles():
        return spark.createDataFrame([], f"{MONTH} string, rows long, files long")
    return (rows.select(MONTH, F.col("_metadata.file_path").alias("_file")).groupBy(MONTH, "_file").agg(F.count("*").alias("_n"))
            .groupBy(MONTH).agg(F.sum("_n").alias("rows"), F.count("*").alias("files")))


def compact(spark: SparkSession, path: str) -> DataFrame:
    """Merge the small files that appends leave behind; returns purchase_month, rows, files_before and files_after.

    Months with more files than their rows need are written anew, as they are, and published together. Readers see the
    same rows at any moment, and one that has begun keeps its files, since replaced ones stay in place. How many files a
    month gets depends on its rows alone, so a second run finds nothing to do.
    """
    needed = F.ceil(F.col("rows") / FILE_ROWS)
    before = month_files(spark, path).withColumn("_needed", needed).checkpoint()
    crowded = F.broadcast(before.where("files > _needed").select(_month_key().alias("_key"), "_needed"))
    months = [r[0] for r in before.where("files > _needed").select(MONTH).collect()]
    rows = _current_rows(spark, path).drop(VERSION).withColumn("_key", _month_key()).join(crowded, "_key")
    spread = F.pmod(F.xxhash64(*S.LEDGER_KEY), F.col("_needed"))
    replace_months(spark, path, months, rows.repartition("_key", spread).select(*STORED_COLUMNS, MONTH))
    after = month_files(spark, path).select(_month_key().alias("_key"), F.col("files").alias("files_after"))
    return (before.withColumn("_key", _month_key()).join(after, "_key")
            .select(MONTH, "rows", F.col("files").alias("files_before"), "files_after"))


def _write(rows: DataFrame, path: str, version: Column) -> None:
    (rows.select(*STORED_COLUMNS, MONTH).withColumn(VERSION, version)
     .write.mode("append").partitionBy(MONTH, VERSION).parquet(_rows_path(path)))


def create(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Create the table from existing stored rows."""
    (_with_month(_stored(rows)).withColumn(VERSION, F.lit(0).cast("bigint"))
     .write.mode("errorifexists").partitionBy(MONTH, VERSION).parquet(_rows_path(path)))


def _publish(spark: SparkSession, path: str, months: list, version: int) -> None:
    """Make ``version`` the current one of ``months``: one file, which is there whole or not at all."""
    spark.createDataFrame([(m, version) for m in months], _PUBLISHED).coalesce(1).write.mode("append").parquet(_published_path(path))


def replace_months(spark: SparkSession, path: str, months: list, rows: DataFrame) -> None:
    """Replace all rows of ``months`` by ``rows`` (stored columns and purchase_month, of these months only)."""
    if months:
        version = new_load_id()
        _write(rows, path, F.lit(version).cast("bigint"))
        _publish(spark, path, months, version)


def _in_months(months: list) -> Column:
    return _month_key().isin([m or "" for m in months])


def _months(rows: DataFrame) -> set:
    return {r[0] for r in rows.select(MONTH).distinct().collect()}


def append(spark: SparkSession, path: str, incoming: DataFrame, load_id: int | None = None,
           base: DataFrame | None = None) -> DataFrame:
    """Append ledger rows whose (source_file, doc_index, line_no) is not stored yet.

    The stored side contributes its three key columns only (column pruning at
    the scan), and only keys of source files present in the batch go on to the
    anti-join. A stored row counts whatever month it was filed under. Only new
    rows are written, so running the same append twice adds nothing. Returns the
    rows this call added, read back from the table.
    """
    load_id = new_load_id() if load_id is None else load_id
    rows = written(_with_month(incoming.select(*S.LEDGER_COLUMNS)), "incoming")
    batch_files = rows.select("source_file").distinct()
    stored_keys = read(spark, path, base).select(*S.LEDGER_KEY).join(batch_files, "source_file", "left_semi")
    new = (rows.join(stored_keys, S.LEDGER_KEY, "left_anti")
           .withColumn("load_id", F.lit(load_id).cast("bigint"))
           .withColumn("loaded_at", F.current_timestamp()))
    _write(new, path, _current_version(spark, path))
    return read(spark, path).where(F.col("load_id") == load_id).select(*S.LEDGER_COLUMNS)


def deduplicate(spark: SparkSession, path: str, base: DataFrame | None = None) -> DataFrame:
    """Rewrite every month holding exact repeated rows with one copy of each.

    Returns the repeated groups (key, load_id, copies) found before the rewrite.
    """
    stored = read(spark, path, base)
    repeated = stored.groupBy(*stored.columns).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2).checkpoint()
    months = sorted(_months(repeated), key=str)
    replace_months(spark, path, months, stored.where(_in_months(months)).distinct())
    return repeated.select(*S.LEDGER_KEY, "load_id", "copies")


def reclassify(spark: SparkSession, path: str, classify, base: DataFrame | None = None) -> DataFrame:
    """Re-apply ``classify`` (frame with item_name -> + new_category, new_type) to every stored row.

    Months holding a changed row are rewritten with the new class; nothing
    else changes. Returns the distinct changed (key, name, old, new).
    """
    stored = read(spark, path, base)
    classes = classify(stored.select("item_name").distinct()).withColumnRenamed("item_name", "_name")
    marked = stored.join(classes, F.col("item_name").eqNullSafe(F.col("_name")), "left").drop("_name")
    changed = ~(F.col("category").eqNullSafe(F.col("new_category")) & F.col("type").eqNullSafe(F.col("new_type")))
    report = (marked.where(changed)
              .select(*S.LEDGER_KEY, "item_name", "category", "type", "new_category", "new_type", MONTH)
              .distinct().checkpoint())
    months = sorted(_months(report), key=str)
    rewritten = (marked.where(_in_months(months))
                 .withColumn("category", F.col("new_category")).withColumn("type", F.col("new_type")))
    replace_months(spark, path, months, rewritten)
    return report.drop(MONTH).distinct()


def merge_receipts(spark: SparkSession, path: str, incoming: DataFrame, load_id: int | None = None,
                   base: DataFrame | None = None) -> None:
    """Replace every stored receipt present in ``incoming`` by its incoming rows.

    A receipt is (source_file, doc_index); it never mixes old and new rows.
    Only months that hold an incoming row or a replaced stored row are
    rewritten. Running the same merge twice gives the same table.
    """
    load_id = new_load_id() if load_id is None else load_id
    rows = written(_with_month(incoming.select(*S.LEDGER_COLUMNS)).withColumn("load_id", F.lit(load_id).cast("bigint"))
                   .withColumn("loaded_at", F.current_timestamp()), "incoming")
    stored = read(spark, path, base)
    receipts = rows.select(*S.RECEIPT_KEY).distinct()
    replaced = stored.select(*S.RECEIPT_KEY, MONTH).join(receipts, S.RECEIPT_KEY, "left_semi")
    months = sorted(_months(rows) | _months(replaced), key=str)
    kept = stored.where(_in_months(months)).join(receipts, S.RECEIPT_KEY, "left_anti")
    replace_months(spark, path, months, kept.select(*STORED_COLUMNS, MONTH).unionByName(rows.select(*STORED_COLUMNS, MONTH)))
