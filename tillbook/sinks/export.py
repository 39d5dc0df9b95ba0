"""CSV export of the ledger's export view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas as S


def export_csv(view: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write the 12 export columns as UTF-8 CSV with a header, replacing the folder.

    Decimals are rendered in plain notation, nulls as empty fields; fields with
    commas, quotes or line breaks are quoted. Tasks write in parallel unless a
    single file is requested.
    """
    text = view.select(*[F.col(c).cast("string").alias(c) for c in S.EXPORT_COLUMNS])
    if single_file:
        text = text.coalesce(1)
    (text.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("emptyValue", '""').option("nullValue", "").csv(folder))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The exported rows, header applied, every column as text.

    Empty fields read as null and quoted empty fields ("") as empty text: the
    reader's null marker is set to a character that never appears unquoted, so
    the two stay apart exactly as they were written.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in S.EXPORT_COLUMNS])
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("multiLine", True).option("nullValue", "\u0001").option("emptyValue", "")
            .csv(folder))
