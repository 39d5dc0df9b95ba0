"""Checks of what the tills and the uploads delivered: items scanned twice, receipts uploaded again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas as S
from tillbook.functions import dates as D
from tillbook.functions import numbers as N
from tillbook.operators import body as B
from tillbook.operators.ledger import first_header_date

RECEIPT = ["fmt", *S.RECEIPT_KEY]


def double_scan_suspects(documents: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Runs of neighbouring sale lines of one receipt with the same name and total before discount.

    Discounts and notes between two sale lines do not part them. A missing name or total equals nothing.
    """
    js = B.sale_lines(documents).select(
        F.lit("json").alias("fmt"), *S.LEDGER_KEY, F.col("name").alias("item_name"),
        (F.col("total").cast("decimal(20,0)") / 100).cast(S.COST).alias("total"))
    cs = csv_lines.select(
        F.lit("csv").alias("fmt"), "source_file", F.lit(0).alias("doc_index"), "line_no", "item_name",
        N.plain_number(F.col("price"), "decimal(18,2)").alias("total"))
    printed = Window.partitionBy(*RECEIPT).orderBy("line_no")
    again = (F.col("item_name") == F.lag("item_name").over(printed)) & (F.col("total") == F.lag("total").over(printed))
    runs = (js.unionByName(cs).withColumn("_new", F.when(again, 0).otherwise(1))
            .withColumn("_run", F.sum("_new").over(printed)))
    return (runs.groupBy(*RECEIPT, "_run")
            .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
                 F.first("item_name").alias("item_name"), F.first("total").alias("total"), F.count("*").alias("scans"))
            .where("scans > 1").drop("_run")
            .withColumn("extra_cost", (F.col("total") * (F.col("scans") - 1)).cast(S.SUM_COST)))


def _document_contents(json_receipts: DataFrame) -> DataFrame:
    """Each delivered document with a digest of its purchase instant and body; undated and saleless ones are left out."""
    instant = D.parse_instant(first_header_date(F.col("header")))
    sold = F.exists("body", lambda e: e["sellLine"].isNotNull())
    return (json_receipts.where(instant.isNotNull() & sold)
            .select(F.lit("json").alias("fmt"), *S.RECEIPT_KEY, "received_at",
                    F.sha2(F.to_json(F.struct(F.unix_micros(instant).alias("at"), "body")), 256).alias("content"))
            .dropDuplicates([*S.RECEIPT_KEY, "received_at"]))


def _file_contents(csv_lines: DataFrame) -> DataFrame:
    """Each delivered CSV file with a digest of its set of lines; files without any valid date are left out.

    Lines are hashed one by one and the hashes summed, so no task needs a whole file.
    """
    # hashes pass over nulls, so which fields are null is hashed as well
    fields = ["line_no", *S.CSV_FIELDS, *[F.isnull(c) for c in S.CSV_FIELDS]]
    hashes = [F.xxhash64(F.lit(seed), *fields).cast("decimal(38,0)").alias(f"h{seed}") for seed in (1, 2)]
    lines = (csv_lines.select("source_file", "received_at", "line_no", D.csv_date(F.col("date")).isNotNull().alias("dated"), *hashes)
             .dropDuplicates(["source_file", "received_at", "line_no"]))
    return (lines.groupBy("source_file", "received_at")
            .agg(F.max("dated").alias("dated"), F.concat_ws(" ", F.count("*"), F.sum("h1"), F.sum("h2")).alias("content"))
            .where("dated").select(F.lit("csv").alias("fmt"), "source_file", F.lit(0).alias("doc_index"), "received_at", "content"))


def repeated_receipts(json_receipts: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Deliveries whose content an earlier delivery already had, under the same or another file name."""
    place = ["received_at", *S.RECEIPT_KEY]
    all_deliveries = _document_contents(json_receipts).unionByName(_file_contents(csv_lines))
    originals = (all_deliveries.groupBy("fmt", "content").agg(F.min(F.struct(*place)).alias("o"), F.count("*").alias("n"))
                 .where("n > 1").select("fmt", "content", "o"))
    is_original = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"o.{c}") for c in place])
    return (all_deliveries.join(originals, ["fmt", "content"]).where(~is_original)
            .select(*RECEIPT, "received_at", *[F.col(f"o.{c}").alias(f"original_{c}") for c in (*S.RECEIPT_KEY, "received_at")],
                    (F.col("source_file") != F.col("o.source_file")).alias("renamed")))
