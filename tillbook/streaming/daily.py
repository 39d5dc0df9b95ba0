"""Daily spend of the JSON store, kept current while receipts stream in.

Each document version is reduced, inside its row, to its contribution: purchase
day, place, spend in hundredths, sale lines and non-null costs. The latest
contribution of each document is kept, and the daily table sums them. Late
documents need no cut-off: a contribution counts on its own day whenever it
arrives, and a later delivery of a document takes the place of the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas as S
from tillbook.operators.body import sale_hundredths
from tillbook.operators.ledger import with_document_times
from tillbook.sources.tables import StoreProfile
from tillbook.streaming.batch_tables import LatestRows

CONTRIBUTION = (T.StructType().add("source_file", "string").add("doc_index", "integer")
                .add("received_at", "timestamp").add("day", "date").add("place", "string")
                .add("spend_c", "long").add("lines", "long").add("n_costs", "long"))


def document_contributions(docs: DataFrame, profile: StoreProfile) -> DataFrame:
    """One row per document version: its ledger contribution, computed inside the row.

    Costs are summed as integer hundredths (the same rule as the ledger's net
    cost); intermediate arrays are separate columns so each is built once. An
    undated document contributes nothing.
    """
    return (with_document_times(docs, profile.tz)
            .withColumn("_sales", F.when(F.col("purchased_at").isNotNull(), sale_hundredths(F.col("body"))).otherwise(F.array()))
            .withColumn("_costs", F.array_compact("_sales"))
            .select(*S.RECEIPT_KEY, "received_at",
                    F.to_date("purchased_at").alias("day"), F.lit(profile.place).alias("place"),
                    F.aggregate("_costs", F.lit(0).cast("bigint"), lambda a, c: a + c).alias("spend_c"),
                    F.size("_sales").cast("bigint").alias("lines"), F.size("_costs").cast("bigint").alias("n_costs")))


def latest_contributions(spark: SparkSession, path: str) -> LatestRows:
    """The table of each document's latest contribution, fed with ``document_contributions``."""
    return LatestRows(spark, path, CONTRIBUTION, S.RECEIPT_KEY, "received_at")


def daily_spend(contributions: DataFrame) -> DataFrame:
    """Spend, lines and receipts per day and place; days with lines only."""
    spend = F.when(F.sum("n_costs") > 0, F.sum("spend_c").cast("decimal(38,0)") / F.lit(100))
    return (contributions.where(F.col("lines") > 0).groupBy("day", "place")
            .agg(spend.cast(S.SUM_COST).alias("spend"), F.sum("lines").alias("lines"), F.count("*").alias("receipts")))
