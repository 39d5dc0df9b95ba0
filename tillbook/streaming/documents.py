"""Current JSON documents maintained as receipts stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas as S
from tillbook.streaming.batch_tables import LatestRows

KEY = S.RECEIPT_KEY
DOCUMENTS = (T.StructType().add("source_file", "string").add("doc_index", "integer")
             .add("received_at", "timestamp").add("n_body", "integer"))


def receipt_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """JSON receipt rows (Parquet drops in ``source_dir``) as a stream with the declared schema."""
    reader = spark.readStream.schema(S.JSON_RECEIPTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Per delivered document: when it arrived and how many body elements it has."""
    return docs.select(*KEY, "received_at", F.size(F.coalesce("body", F.array())).cast("int").alias("n_body"))


def latest_documents(spark: SparkSession, path: str) -> LatestRows:
    """The table (source_file, doc_index) -> latest received_at, n_body, fed with ``document_sizes``."""
    return LatestRows(spark, path, DOCUMENTS, KEY, "received_at")


def run_foreach(stream: DataFrame, target, checkpoint: str):
    """Consume what is available with ``target`` as the foreachBatch function, then stop."""
    query = (stream.writeStream.foreachBatch(target).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
