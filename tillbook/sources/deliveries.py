"""Which delivery of a receipt is current.

Receipts are re-delivered: identical copies, corrected versions, whole files
again. The latest arrival of a JSON document (source_file, doc_index) or of a
CSV file (source_file) is current; identical copies count once.

Documents and arrival times are selected by aggregations with map-side partial
aggregation, so a document that is delivered very many times never concentrates
its raw rows in one task. Whole till lines are dealt out by delivery instead:
a task that reads the table would have to sort all that it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas as S

LINES_PER_TASK, MOST_LINES_PER_TASK = 100_000, 1_000_000
UNSORTED_PARTS = 200  # up to so many parts, Spark writes a shuffle without sorting it in memory first


def tasks_for(lines: DataFrame) -> int:
    """How many tasks share ``lines`` when they are sorted: it grows with them, so that one task's memory stays bounded."""
    count = lines.count()
    return max(lines.sparkSession.sparkContext.defaultParallelism, min(-(-count // LINES_PER_TASK), UNSORTED_PARTS), -(-count // MOST_LINES_PER_TASK))


def current_documents(json_receipts: DataFrame) -> DataFrame:
    """One row per (source_file, doc_index): the document of its latest arrival."""
    latest = F.max_by(F.struct("received_at", "header", "body"), "received_at")
    return (json_receipts.groupBy("source_file", "doc_index")
            .agg(latest.alias("d"))
            .select("source_file", "doc_index", "d.received_at", "d.header", "d.body"))


def of_latest_delivery(rows: DataFrame, deliveries: DataFrame, key: list) -> DataFrame:
    """The rows that came with the latest delivery of their ``key``; ``deliveries`` is the whole table they are from.

    The latest arrivals are found from the key and the arrival time alone.
    """
    latest = deliveries.groupBy(*key).agg(F.max("received_at").alias("received_at"))
    return rows.join(latest, [*key, "received_at"])


def current_csv_lines(csv_lines: DataFrame) -> DataFrame:
    """Lines of each CSV file's latest delivery, one row per (source_file, line_no).

    A corrected re-delivery with fewer lines drops the lost lines. Whole lines
    are shuffled once: copies are removed on keys that contain those of the join.
    """
    dealt = csv_lines.repartition(tasks_for(csv_lines), "source_file", "received_at")
    lines = of_latest_delivery(dealt, csv_lines, ["source_file"])
    return (lines.groupBy("source_file", "received_at", "line_no").agg(F.max(F.struct(*S.CSV_FIELDS)).alias("l"))
            .select("source_file", "line_no", *[F.col(f"l.{c}").alias(c) for c in S.CSV_FIELDS], "received_at"))


def delivery_report(json_receipts: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Latest arrival, number of arrivals and whether content changed, per JSON
    document and per CSV file."""
    fingerprint = F.sha2(F.to_json(F.struct("header", "body")), 256)
    docs = (json_receipts.groupBy("source_file", "doc_index")
            .agg(F.max("received_at").alias("received_at"),
                 F.count_distinct("received_at").cast("int").alias("deliveries"),
                 (F.min(fingerprint) != F.max(fingerprint)).alias("changed"))
            .select(F.lit("json").alias("fmt"), "source_file", "doc_index", "received_at",
                    "deliveries", "changed"))

    # A CSV delivery's content is its set of distinct lines: fingerprint that set
    # with two order-independent hash sums, then compare fingerprints across arrivals.
    # Hashes pass over nulls, so which fields are null is hashed as well.
    line_cols = ["line_no", *S.CSV_FIELDS, *[F.isnull(c) for c in S.CSV_FIELDS]]
    h1 = F.xxhash64(*line_cols).cast("decimal(38,0)")
    h2 = F.hash(*line_cols).cast("decimal(38,0)")
    distinct_lines = (csv_lines.groupBy("source_file", "received_at", "line_no")
                      .agg(F.first(h1).alias("h1"), F.first(h2).alias("h2")))
    per_arrival = (distinct_lines.groupBy("source_file", "received_at")
                   .agg(F.struct(F.count("*").alias("n"), F.sum("h1").alias("s1"),
                                 F.sum("h2").alias("s2")).alias("fp")))
    files = (per_arrival.groupBy("source_file")
             .agg(F.max("received_at").alias("received_at"),
                  F.count("*").cast("int").alias("deliveries"),
                  (F.min("fp") != F.max("fp")).alias("changed"))
             .select(F.lit("csv").alias("fmt"), "source_file", F.lit(0).alias("doc_index"),
                     "received_at", "deliveries", "changed"))
    return docs.unionByName(files)


def first_deliveries(landing: DataFrame) -> DataFrame:
    """The first delivery of every landing path: earliest arrival, then smallest file_id."""
    cols = landing.columns
    first = F.min_by(F.struct(*cols), F.struct("received_at", "file_id"))
    return landing.groupBy("file_path").agg(first.alias("f")).select(*[F.col(f"f.{c}").alias(c) for c in cols])


def redelivered_paths(landing: DataFrame) -> DataFrame:
    """Landing paths delivered more than once, their arrival span and whether the text changed."""
    content = F.when(F.col("payload").isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("T"), F.sha2(F.col("payload"), 256)))
    return (landing.groupBy("file_path")
            .agg(F.count("*").cast("int").alias("deliveries"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.min_by("file_id", F.struct("received_at", "file_id")).alias("first_file_id"),
                 (F.min(content) != F.max(content)).alias("changed"))
            .where(F.col("deliveries") >= 2))
